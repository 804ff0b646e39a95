"""Profiling of the all-string raw table, used to choose data types, lengths and keys.

Columns are unpivoted into rows so that a single scan can profile any number of them.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count_distinct,
    desc_nulls_first,
    expr,
    length,
    lit,
)

from tillroll.functions.parsing import inferred_type_name, infer_type_index
from tillroll.operators.picking import top_per_group
from tillroll.operators.tables import create_labels_df, union_by_name
from tillroll.schema import SALE_COLUMNS, STORE_COLUMNS
from tillroll.sources.lake import Lake
from tillroll.workspace import materialise


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], *id_columns: str
) -> DataFrame:
    """Unpivot string columns into (``column_name``, ``raw_value``) rows."""
    return df.unpivot(list(id_columns), list(columns), "column_name", "raw_value")


def count_attribute_variants(
    df: DataFrame, key: str, attributes: Mapping[str, str]
) -> DataFrame:
    """Return distinct counts per attribute for keys that have multiple values of any attribute.

    ``attributes`` maps output aliases to source columns. Each distinct count expands its input
    rows, so duplicate rows are pre-aggregated.
    """
    preaggregated = df.dropna(subset=[key]).groupBy(key, *attributes.values()).count()
    count_exprs = (
        count_distinct(column).alias(name) for name, column in attributes.items()
    )
    variant_counts = preaggregated.groupBy(key).agg(
        *count_exprs, F.sum("count").alias("total_rows")
    )
    return variant_counts.filter(" OR ".join(f"{name} > 1" for name in attributes))


def column_profile(
    spark: SparkSession, source: str, columns: Sequence[str] = SALE_COLUMNS
) -> DataFrame:
    """Profile each raw column: null, empty and exact distinct counts, min/max length and value."""
    value_counts = (
        unpivot_columns(_read_staged_sales(spark, source), columns)
        .groupBy("column_name", "raw_value")
        .count()
    )
    agg_exprs = (
        "coalesce(sum(count), 0) AS row_count",
        "coalesce(sum(count) FILTER (WHERE raw_value IS NULL), 0) AS null_count",
        "coalesce(sum(count) FILTER (WHERE raw_value = ''), 0) AS empty_count",
        "count(raw_value) AS distinct_count",
        "min(length(raw_value)) AS min_length",
        "max(length(raw_value)) AS max_length",
        "min(raw_value) AS min_value",
        "max(raw_value) AS max_value",
    )
    padded_counts = union_by_name(
        [value_counts, create_labels_df(spark, "column_name", columns)]
    )
    return padded_counts.groupBy("column_name").agg(*map(expr, agg_exprs))


def column_length_histogram(
    spark: SparkSession,
    source: str,
    columns: Sequence[str] = SALE_COLUMNS,
    count: int = 10,
) -> DataFrame:
    """Count values at each raw column's ``count`` greatest lengths, ranking nulls first."""
    length_counts = (
        unpivot_columns(_read_staged_sales(spark, source), columns)
        .groupBy("column_name", length("raw_value").alias("value_length"))
        .agg(F.count("raw_value").alias("value_count"))
    )
    top_lengths = top_per_group(
        length_counts, ["column_name"], [desc_nulls_first("value_length")], count
    )
    return top_lengths.drop("position")


def column_extreme_values(
    spark: SparkSession,
    source: str,
    columns: Sequence[str] = SALE_COLUMNS,
    count: int = 10,
) -> DataFrame:
    """Return each raw column's longest and shortest distinct values, ranking null as longest."""
    distinct_values = unpivot_columns(
        _read_staged_sales(spark, source), columns
    ).distinct()
    value_lengths = distinct_values.withColumn("value_length", length("raw_value"))
    sort_orders = {"longest": desc_nulls_first, "shortest": asc_nulls_last}
    return union_by_name(
        top_per_group(
            value_lengths,
            ["column_name"],
            [sort_order("value_length"), "raw_value"],
            count,
        ).select(
            "column_name",
            lit(side).alias("side"),
            "position",
            "raw_value",
            "value_length",
        )
        for side, sort_order in sort_orders.items()
    )


def infer_column_types(
    spark: SparkSession, source: str, columns: Sequence[str] = SALE_COLUMNS
) -> DataFrame:
    """Infer each column's type per source file, along with the widest type across all files."""
    file_types = materialise(
        unpivot_columns(_read_staged_sales(spark, source), columns, "source_file")
        .select(
            "source_file", "column_name", infer_type_index("raw_value").alias("width")
        )
        .groupBy("source_file", "column_name")
        .agg(F.count("width").alias("value_count"), F.max("width").alias("width"))
    )
    table_type_expr = coalesce(inferred_type_name(F.max("width")), lit("string")).alias(
        "table_type"
    )
    table_types = file_types.groupBy("column_name").agg(table_type_expr)
    return file_types.join(broadcast(table_types), "column_name").select(
        "source_file",
        "column_name",
        "value_count",
        inferred_type_name(col("width")).alias("file_type"),
        "table_type",
    )


def store_attribute_variants(spark: SparkSession, source: str) -> DataFrame:
    """Find store names that have conflicting attributes and so cannot be used as a key."""
    key, *attributes = STORE_COLUMNS
    columns_by_alias = {
        f"{column.removeprefix('store_')}_variants": column for column in attributes
    }
    return count_attribute_variants(
        _read_staged_sales(spark, source), key, columns_by_alias
    )


def _read_staged_sales(spark: SparkSession, source: str) -> DataFrame:
    return Lake(spark, source).read("staged_sales")
