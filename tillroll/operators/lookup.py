"""Lookup joins that handle key skew by salting hot keys.

If either side is within ``spark.sql.autoBroadcastJoinThreshold``, a regular Spark join is used.
Otherwise the join needs a shuffle, which would send all rows of a hot key to one task. To avoid
this, hot keys are detected by sampling, their rows are spread across multiple salts, and only the
lookup rows for those keys are replicated to every salt. Null keys are salted like any other.
Sampling affects only the partitioning, never the join result.
"""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    sequence,
    when,
    xxhash64,
)

SAMPLE_SHARE = 0.01
MIN_ROWS_PER_SALT = 10_000
SALTS_PER_TASK = 4
# Any key ranked below this limit by frequency accounts for less than 0.1% of the rows.
MAX_HOT_KEYS = 1_000


class Lookup(NamedTuple):
    """A lookup table and its join keys ``on``; ``how`` is left, inner, left_semi or left_anti."""

    table: DataFrame
    on: Sequence[str]
    how: str = "left"
    nulls_match: bool = False


def join_lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
    spread_by: Column | str = "*",
) -> DataFrame:
    """Join ``rows`` to ``table``; see ``join_lookups``."""
    return join_lookups(rows, [Lookup(table, on, how, nulls_match)], spread_by)


def join_lookups(
    rows: DataFrame, lookups: Sequence[Lookup], spread_by: Column | str = "*"
) -> DataFrame:
    """Join ``rows`` to each lookup table in order; all join keys must already exist in ``rows``.

    The salt is a hash of ``spread_by``, which must vary across the rows of a hot key and be
    deterministic across task retries. It defaults to the whole row.
    """
    shuffle_keys = {
        index: step.on
        for index, step in enumerate(lookups)
        if not is_broadcastable(step.table)
    }
    salts = (
        _estimate_hot_key_salts(rows, shuffle_keys)
        if shuffle_keys and not is_broadcastable(rows)
        else {}
    )
    joined = rows.withColumn("_spread", xxhash64(spread_by)) if salts else rows
    for index, step in enumerate(lookups):
        joined = (
            _salted_join(joined, step, salts[index])
            if index in salts
            else _join(joined, step)
        )
    return joined.drop("_spread")


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join on same-named columns using null-safe equality, keeping the left key columns."""
    renamed = {name: f"_right_{name}" for name in on}
    condition = " AND ".join(
        f"{name} <=> {right_name}" for name, right_name in renamed.items()
    )
    joined = left.join(right.withColumnsRenamed(renamed), expr(condition), how)
    return joined.drop(*renamed.values())


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate is within the session's broadcast join threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(rows) <= threshold


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the Spark optimiser's size estimate for ``rows``, in bytes."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def get_salt_budget(spark: SparkSession) -> int:
    """Return the target number of salts for one join: a few per shuffle partition."""
    return SALTS_PER_TASK * int(spark.conf.get("spark.sql.shuffle.partitions"))


def hash_join_key(rows: DataFrame, on: Sequence[str]) -> Column:
    """Hash the join key, cast to its column types in ``rows`` so both sides hash identically."""
    return xxhash64(*(col(name).try_cast(rows.schema[name].dataType) for name in on))


def get_salt_count(hashed_key: Column, salts: Mapping[int, int]) -> Column:
    """Look up the salt count for the key's hash in ``salts``, defaulting to 1."""
    entries = ", ".join(f"{key}L, {count}" for key, count in salts.items())
    return when(hashed_key.isin(*salts), expr(f"map({entries})")[hashed_key]).otherwise(
        1
    )


def assign_salt(row_hash: Column | str, count: Column) -> Column:
    """Assign each row a single salt in the range ``[0, count)``."""
    return pmod(row_hash, count).cast("int")


def explode_salts(count: Column) -> Column:
    """Replicate each row once per salt."""
    return explode(sequence(lit(0), count - 1))


def _estimate_hot_key_salts(
    rows: DataFrame, join_keys: Mapping[int, Sequence[str]]
) -> dict[int, dict[int, int]]:
    """Return the salt count for each hot key hash, by lookup index; omit lookups with no hot keys.

    All join keys are sampled in one pass. An extra constant key is counted to get the sample size.
    """
    columns = dict.fromkeys(name for on in join_keys.values() for name in on)
    hashes = array(*(hash_join_key(rows, on) for on in join_keys.values()), lit(0))
    min_sampled_rows = MIN_ROWS_PER_SALT * SAMPLE_SHARE
    top_keys = (
        rows.select(*columns)
        .sample(SAMPLE_SHARE, seed=0)
        .select(posexplode(hashes).alias("key", "hash"))
        .groupBy("key", "hash")
        .agg(F.count("*").alias("rows"))
        .filter(col("rows") > min_sampled_rows)
        .orderBy(desc("rows"), desc("key"))
        .take(MAX_HOT_KEYS * len(join_keys) + 1)
    )
    if not top_keys:
        return {}
    sample_total, *candidates = top_keys
    rows_per_salt = max(
        min_sampled_rows, sample_total.rows / get_salt_budget(rows.sparkSession)
    )
    lookup_indices, salts = list(join_keys), {}
    for stats in candidates:
        if stats.rows > rows_per_salt:
            salts.setdefault(lookup_indices[stats.key], {})[stats.hash] = math.ceil(
                stats.rows / rows_per_salt
            )
    return salts


def _salted_join(rows: DataFrame, step: Lookup, salts: Mapping[int, int]) -> DataFrame:
    count = get_salt_count(hash_join_key(rows, step.on), salts)
    salted_step = step._replace(
        table=step.table.withColumn("_salt", explode_salts(count)),
        on=[*step.on, "_salt"],
    )
    return _join(
        rows.withColumn("_salt", assign_salt("_spread", count)), salted_step
    ).drop("_salt")


def _join(rows: DataFrame, step: Lookup) -> DataFrame:
    if step.nulls_match:
        return join_null_safe(rows, step.table, step.on, step.how)
    return rows.join(step.table, list(step.on), step.how)
