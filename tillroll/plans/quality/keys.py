"""Row counts and star schema key checks, as the lake does not enforce key constraints."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, expr, lit, posexplode

from tillroll.functions.measures import money_sum
from tillroll.operators.tables import create_labels_df, row_counts, union_by_name
from tillroll.plans.star.stored import Star
from tillroll.schema import DIMENSION_KEYS, STAR_SCHEMAS
from tillroll.sources.lake import Lake


def compute_key_usage(star: Star) -> DataFrame:
    """Aggregate dimension rows, fact rows and revenue per key column and value, including null.

    Covers all five keys with one fact table scan, one aggregation and no joins. Key columns are
    encoded by index during aggregation, and each gets a null-key row even if all tables are empty.
    """
    tables = star.tables()
    key_columns = list(DIMENSION_KEYS.values())
    fact_keys = star.facts.select(
        posexplode(array(*key_columns)).alias("key", "key_value"), "revenue"
    )
    dimension_keys = (
        tables[name].selectExpr(
            f"{index} AS key", f"{key} AS key_value", "false AS is_fact"
        )
        for index, (name, key) in enumerate(DIMENSION_KEYS.items())
    )
    placeholder_rows = create_labels_df(star.lake.spark, "key", range(len(key_columns)))
    return (
        union_by_name(
            [
                fact_keys.withColumn("is_fact", lit(True)),
                *dimension_keys,
                placeholder_rows,
            ]
        )
        .groupBy("key", "key_value")
        .agg(
            expr("count_if(NOT is_fact) AS dimension_rows"),
            expr("count_if(is_fact) AS facts"),
            coalesce(money_sum("revenue"), lit(0)).alias("revenue"),
        )
        .withColumn("key_column", lit(key_columns)[col("key")])
        .drop("key")
    )


def star_foreign_key_check(spark: SparkSession, source: str) -> DataFrame:
    """Report nulls, orphans, lost revenue and unused dimension ids for the five foreign keys."""
    null_condition = "key_value IS NULL"
    orphan_condition = "key_value IS NOT NULL AND dimension_rows = 0"
    agg_exprs = (
        "sum(facts) AS fact_rows",
        f"sum(if({null_condition}, facts, 0)) AS null_rows",
        f"sum(if({orphan_condition}, facts, 0)) AS orphan_rows",
        f"count_if({orphan_condition}) AS orphan_ids",
        f"double(sum(if({null_condition} OR {orphan_condition}, revenue, 0))) AS lost_revenue",
        "count_if(key_value IS NOT NULL AND facts = 0) AS unused_ids",
    )
    return (
        compute_key_usage(Star.at(spark, source))
        .groupBy("key_column")
        .agg(*map(expr, agg_exprs))
    )


def star_primary_key_check(spark: SparkSession, source: str) -> DataFrame:
    """List duplicate or null dimension keys and the extra revenue caused by join fan-out."""
    when_clauses = " ".join(
        f"WHEN '{key}' THEN '{name}'" for name, key in DIMENSION_KEYS.items()
    )
    return (
        compute_key_usage(Star.at(spark, source))
        .filter("dimension_rows > if(key_value IS NULL, 0, 1)")
        .selectExpr(
            f"CASE key_column {when_clauses} END AS table_name",
            "key_value",
            "dimension_rows",
            "if(key_value IS NULL, 0, facts) AS fact_rows",
            "double(if(key_value IS NULL, 0, revenue * (dimension_rows - 1))) AS extra_revenue",
        )
    )


def table_row_counts(
    spark: SparkSession, source: str, tables: Sequence[str] = tuple(STAR_SCHEMAS)
) -> DataFrame:
    """Count the rows in stored tables, defaulting to the six star schema tables."""
    lake = Lake(spark, source)
    return row_counts({name: lake.read(name) for name in tables})
