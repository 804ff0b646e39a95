"""Select the first, last or top N rows per key. Each task reduces its rows before the shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, expr, max_by, min_by, row_number


def first_per_key(
    df: DataFrame, key: Sequence[str], order: Column | str, columns: Sequence[str]
) -> DataFrame:
    """Return the key and ``columns`` of the row with the smallest ``order`` for each key."""
    return _select_per_key(min_by, df, key, order, columns)


def last_per_key(
    df: DataFrame, key: Sequence[str], order: Column | str, columns: Sequence[str]
) -> DataFrame:
    """Return the key and ``columns`` of the row with the largest ``order`` for each key."""
    return _select_per_key(max_by, df, key, order, columns)


def top_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based ``position`` column.

    Spark rewrites the row number filter as a group limit that also applies before the shuffle, so
    each input partition sends at most ``limit`` rows per group, regardless of group size.
    """
    position = row_number().over(Window.partitionBy(*group).orderBy(*order))
    return df.withColumn("position", position).filter(col("position") <= limit)


def _select_per_key(
    agg_func: Callable[[Column, Column | str], Column],
    df: DataFrame,
    key: Sequence[str],
    order: Column | str,
    columns: Sequence[str],
) -> DataFrame:
    selected_row = agg_func(expr(f"struct({', '.join(columns)})"), order).alias(
        "chosen"
    )
    return df.groupBy(*key).agg(selected_row).select(*key, "chosen.*")
