"""Scalable row numbers, running sums and lag/lead values for large tables and skewed groups.

A window function shuffles each group, or the whole table, to a single task. These operators
range-partition the rows instead. Each partition is processed independently, and values needed from
other partitions come from a summary of one or two rows per partition.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    struct,
)

from tillroll.operators.lookup import join_null_safe
from tillroll.workspace import materialise

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_PARTITION_ID_STRIDE = 1 << 33


def add_row_numbers(
    df: DataFrame, order: Sequence[Column | str], output_column: str, start: int = 1
) -> DataFrame:
    """Prepend a column of consecutive row numbers, counting from ``start`` in the given order.

    If the ordering has no ties, the result is independent of the input partitioning.
    """
    sorted_df = _sort_into_partitions(df, order)
    partition_sizes = dict(sorted_df.groupBy("_slice").count().collect())
    partition_ids = range(max(partition_sizes, default=0))
    offsets = accumulate(
        (partition_sizes.get(index, 0) for index in partition_ids), initial=start
    )
    row_num = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[_slice] + _place"
    )
    return sorted_df.select(row_num.alias(output_column), *df.columns)


def add_window_columns(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    *,
    running: Mapping[str, str] | None = None,
    overall: Mapping[str, str] | None = None,
    previous: Mapping[str, str] | None = None,
    following: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add window columns over each ordered group, given as ``{column name: SQL expression}``.

    ``running`` is the cumulative sum of a non-null expression, including the current row, and
    ``overall`` is its group total. ``previous`` and ``following`` are an expression's lag and lead,
    which are null at group boundaries. Nulls in ``group`` compare equal. If ``group`` is empty, the
    whole table is treated as one group.
    """
    if not group:
        df = df.withColumn("_table", lit(0))
        group = ["_table"]
    sorted_df = _sort_into_partitions(df, [*group, *order])
    local_window = Window.partitionBy(*group, "_slice")
    group_window = Window.partitionBy(*group)
    row_window = local_window.orderBy("_place")
    summary_window = group_window.orderBy("_slice")

    partial_aggs = {}
    carry_columns = {}
    output_columns = {}
    for name, expr in (running or {}).items():
        partial_aggs[name] = F.sum(F.expr(expr))
        carry_columns[name] = F.sum(name).over(
            summary_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        local_sum = F.sum(F.expr(expr)).over(
            row_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        output_columns[name] = local_sum + coalesce(name, lit(0))
    for name, expr in (overall or {}).items():
        partial_aggs[name] = F.sum(F.expr(expr))
        carry_columns[name] = F.sum(name).over(group_window)
        output_columns[name] = coalesce(name, F.sum(F.expr(expr)).over(local_window))
    for shift_exprs, boundary_agg, shift in (
        (previous, max_by, lag),
        (following, min_by, lead),
    ):
        for name, expr in (shift_exprs or {}).items():
            value_struct = struct(F.expr(expr).alias("value"))
            partial_aggs[name] = boundary_agg(value_struct, "_place")
            carry_columns[name] = shift(name).over(summary_window)
            output_columns[name] = coalesce(shift(value_struct).over(row_window), name)[
                "value"
            ]

    # Only a partition's first and last groups can span other partitions, so this table has at
    # most two rows per partition, regardless of the number of rows and groups.
    boundary_df = (
        sorted_df.groupBy(*group, "_slice")
        .agg(*(column.alias(name) for name, column in partial_aggs.items()))
        .withColumns({**carry_columns, "_slices": count("*").over(group_window)})
        .filter(col("_slices") > 1)
    )
    joined_df = join_null_safe(
        sorted_df, broadcast(boundary_df), [*group, "_slice"], "left"
    )
    return joined_df.withColumns(output_columns).drop(
        "_table", "_slice", "_slices", "_place"
    )


def rank_distinct_values(
    df: DataFrame, group: Sequence[str], value_column: str, descending: bool = False
) -> DataFrame:
    """Rank the distinct values within each group, for computing exact ranks and quantiles.

    ``ties`` counts rows with the value, ``ahead`` preceding rows and ``group_rows`` the whole group.
    """
    counts_df = df.groupBy(*group, value_column).agg(count("*").alias("ties"))
    order = [desc(value_column) if descending else value_column]
    cumulative_df = add_window_columns(
        counts_df,
        group,
        order,
        running={"through": "ties"},
        overall={"group_rows": "ties"},
    )
    return cumulative_df.selectExpr(
        *group, value_column, "ties", "through - ties AS ahead", "group_rows"
    )


def _sort_into_partitions(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Sort the rows and add their partition id (``_slice``) and index within it (``_place``).

    Spark samples the data to choose range boundaries, so the result is materialised before it is
    counted: recomputing the sort could produce different partitions.
    """
    return materialise(
        df.orderBy(*order).selectExpr(
            "*",
            "spark_partition_id() AS _slice",
            f"monotonically_increasing_id() % {_PARTITION_ID_STRIDE} AS _place",
        )
    )
