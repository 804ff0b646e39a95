"""Joins in which one key may have many rows on both sides, such as a shared phone number.

The output is then far larger than the inputs. Broadcast joins and Spark's skew handling both rely
on input size, so neither prevents a single task from producing all of it. This module partitions
the join matrix of each such key into a grid of cells. Each input row is replicated along one grid
row or column, and every match is produced in exactly one cell (Okcan and Riedewald, "Processing
Theta-Joins using MapReduce", 2011).
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc, xxhash64

from tillroll.operators.lookup import (
    MAX_HOT_KEYS,
    explode_salts,
    hash_join_key,
    join_lookup,
    assign_salt,
    get_salt_budget,
    get_salt_count,
)
from tillroll.operators.tables import union_by_name
from tillroll.workspace import materialise

# With at most this many table rows per key, the join fan-out is too small to need a salt grid.
FEW_MATCHES = 100
MIN_MATCHES_PER_CELL = 100_000


def join_many_to_many(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner or left join two DataFrames of distinct rows; ``table`` is read more than once."""
    table = table.dropna(subset=list(on))
    if table.groupBy(*on).count().filter(col("count") > FEW_MATCHES).isEmpty():
        return join_lookup(rows, table, on, how)
    rows = materialise(rows)
    left_salts, right_salts = _compute_salt_grids(rows, table, on)
    if not left_salts:
        return join_lookup(rows, table, on, how)
    if how == "left":
        unmatched = join_lookup(rows, table.select(*on).distinct(), on, "left_anti")
        return union_by_name(
            [_join_with_salt_grid(rows, table, on, left_salts, right_salts), unmatched]
        )
    return _join_with_salt_grid(rows, table, on, left_salts, right_salts)


def _join_with_salt_grid(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    left_salts: dict[int, int],
    right_salts: dict[int, int],
) -> DataFrame:
    key_hash = hash_join_key(rows, on)
    salted_keys = [*on, "_line", "_column"]
    grid_height = get_salt_count(key_hash, left_salts)
    grid_width = get_salt_count(key_hash, right_salts)
    left = rows.withColumn("_line", assign_salt(xxhash64("*"), grid_height))
    right = table.withColumn("_column", assign_salt(xxhash64("*"), grid_width))
    num_partitions = get_salt_budget(rows.sparkSession)
    left = left.withColumn("_column", explode_salts(grid_width)).repartition(
        num_partitions, *salted_keys
    )
    right = right.withColumn("_line", explode_salts(grid_height)).repartition(
        num_partitions, *salted_keys
    )
    return left.join(right.hint("merge"), salted_keys).drop("_line", "_column")


def _compute_salt_grids(
    rows: DataFrame, table: DataFrame, on: Sequence[str]
) -> tuple[dict[int, int], dict[int, int]]:
    """Return the left and right salt counts for each key with too many matches for one cell."""
    key_hash = hash_join_key(rows, on).alias("hash")
    hot_keys = (
        rows.groupBy(key_hash)
        .agg(count("*").alias("height"))
        .join(table.groupBy(key_hash).agg(count("*").alias("width")), "hash")
        .withColumn("matches", col("height").cast("double") * col("width"))
        .filter(col("matches") > MIN_MATCHES_PER_CELL)
        .orderBy(desc("matches"))
        .take(MAX_HOT_KEYS)
    )
    matches_per_cell = sum(stats.matches for stats in hot_keys) / get_salt_budget(
        rows.sparkSession
    )
    left_salts, right_salts = {}, {}
    for stats in hot_keys:
        num_cells = math.ceil(
            stats.matches / max(matches_per_cell, MIN_MATCHES_PER_CELL)
        )
        # Square cells minimise row replication.
        left_salts[stats.hash] = min(
            math.ceil(math.sqrt(num_cells * stats.height / stats.width)), num_cells
        )
        right_salts[stats.hash] = math.ceil(num_cells / left_salts[stats.hash])
    return left_salts, right_salts
