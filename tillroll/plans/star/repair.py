"""Repair a star schema so that every fact matches exactly one row in each dimension."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    nvl,
)

from tillroll.functions.measures import total
from tillroll.functions.ordering import sort_key
from tillroll.operators.lookup import Lookup, join_lookup
from tillroll.operators.picking import first_per_key
from tillroll.operators.tables import ForeignKey, validate_keys, union_by_name
from tillroll.plans.star.build import validate_sales_totals
from tillroll.plans.star.stored import Star
from tillroll.schema import DIMENSION_KEYS, STAR_SCHEMAS
from tillroll.sources.filesystem import is_same_folder
from tillroll.sources.lake import Lake
from tillroll.workspace import materialise, run_concurrently, temporary_steps

UNKNOWN_ID = -1
LABEL_COLUMNS = {
    "dim_customer": "customer_last_name",
    "dim_product": "product_name",
    "dim_store": "store_name",
    "dim_supplier": "supplier_name",
    "dim_date": "full_date",
}


def flag_rows_to_drop(dimension: DataFrame, key: str) -> DataFrame:
    """Add a drop ``reason`` (null for retained rows) and the surviving id, ``kept_as``.

    For duplicate ids, the first row ordered by the other columns is retained. For duplicate
    dates, the smallest id is retained.
    """
    rows = materialise(dimension.withColumn("_row", monotonically_increasing_id()))
    order = sort_key(*dimension.drop(key).columns, "_row")
    first_rows = first_per_key(
        rows.dropna(subset=[key]), [key], order, rows.drop(key).columns
    )
    first_rows = first_rows.withColumn("kept_as", col(key))
    if key == "date_id":
        min_ids = first_rows.groupBy("full_date").agg(F.min(key).alias("smallest"))
        first_rows = join_lookup(first_rows, min_ids, ["full_date"]).withColumn(
            "kept_as", nvl("smallest", key)
        )
    reason = f"""
        CASE WHEN {key} IS NULL THEN 'null_id'
             WHEN _row <> first_row THEN 'repeated_id'
             WHEN {key} <> kept_as THEN 'repeated_day' END AS reason
    """
    joined = join_lookup(
        rows, first_rows.selectExpr(key, "_row AS first_row", "kept_as"), [key]
    )
    return joined.selectExpr(*dimension.columns, reason, "kept_as")


def aggregate_facts_by_key(facts: DataFrame) -> DataFrame:
    """Return the fact count and revenue per dimension and referenced id, in a single scan."""
    renamed = facts.withColumnsRenamed(
        {key: name for name, key in DIMENSION_KEYS.items()}
    )
    return (
        renamed.unpivot("revenue", list(DIMENSION_KEYS), "table_name", "key_value")
        .groupBy("table_name", "key_value")
        .agg(count("*").alias("fact_rows"), total("revenue").alias("revenue"))
    )


def repair_star(star: Star, lake: Lake) -> None:
    """Overwrite the lake's star schema with the repaired one, hidden from readers until validated.

    Dropped rows go to ``<dimension>_dropped`` and placeholder ids to ``<dimension>_placeholders``.
    """

    def flag_dimension(name: str) -> DataFrame:
        return materialise(
            flag_rows_to_drop(star.lake.read(name), DIMENSION_KEYS[name])
        )

    def repair_dimension(name: str) -> DataFrame:
        key = DIMENSION_KEYS[name]
        valid_rows = flagged[name].filter("reason IS NULL")
        lake.replace(f"{name}_dropped", flagged[name].filter("reason IS NOT NULL"))
        fact_keys = key_totals.filter(col("table_name") == name).select(
            col("key_value").alias(key)
        )
        placeholders = lake.replace(
            f"{name}_placeholders", fact_keys.join(valid_rows, key, "left_anti")
        )
        return lake.replace(
            name, union_by_name([valid_rows.drop("reason", "kept_as"), placeholders])
        )

    with lake.rewriting(*STAR_SCHEMAS), temporary_steps():
        flagged = run_concurrently(
            lake.spark, {name: partial(flag_dimension, name) for name in DIMENSION_KEYS}
        )
        date_id_map = (
            flagged["dim_date"]
            .filter("reason = 'repeated_day'")
            .select("date_id", "kept_as")
        )
        remapped = star.facts_with(Lookup(date_id_map, ["date_id"]))
        remapped = remapped.withColumn("date_id", coalesce("kept_as", "date_id"))
        filled = remapped.fillna(UNKNOWN_ID, list(DIMENSION_KEYS.values()))
        facts = lake.replace("fact_sales", filled.select(*star.facts.columns))
        key_totals = materialise(aggregate_facts_by_key(facts))
        repaired = run_concurrently(
            lake.spark,
            {name: partial(repair_dimension, name) for name in DIMENSION_KEYS},
        )

        primary_keys = {name: [key] for name, key in DIMENSION_KEYS.items()}
        foreign_keys = [
            ForeignKey("fact_sales", key, name, key)
            for name, key in DIMENSION_KEYS.items()
        ]
        validate_keys(repaired | {"fact_sales": facts}, primary_keys, foreign_keys)
        validate_sales_totals(star.facts, facts)


def star_repair(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write a copy of the star schema in which joins neither drop nor double-count revenue.

    Duplicate ids and dates are merged, null foreign keys become -1, and orphaned keys get an empty
    placeholder row. Returns each repaired dimension row with its fact totals and merged row count.
    """
    lake = Lake.for_output(spark, output, "star_repair")
    if is_same_folder(spark, source, lake.folder):
        raise ValueError(
            "the repaired star needs another folder than the one it is read from"
        )
    repair_star(Star.at(spark, source), lake)

    report_parts = [aggregate_facts_by_key(lake.read("fact_sales"))]
    for name, key in DIMENSION_KEYS.items():
        dimension_parts = [
            lake.read(name).selectExpr(
                f"{key} AS key_value", f"string({LABEL_COLUMNS[name]}) AS label"
            ),
            lake.read(f"{name}_placeholders").selectExpr(
                f"{key} AS key_value", "true AS invented"
            ),
            lake.read(f"{name}_dropped")
            .selectExpr("kept_as AS key_value", "reason")
            .dropna(),
        ]
        report_parts.append(
            union_by_name(dimension_parts).withColumn("table_name", lit(name))
        )
    return (
        union_by_name(report_parts)
        .groupBy("table_name", "key_value")
        .agg(
            F.max("label").alias("label"),
            (count("invented") > 0).alias("is_placeholder"),
            count("reason").alias("merged_rows"),
            total("fact_rows").alias("fact_rows"),
            total("revenue").cast("double").alias("total_revenue"),
        )
    )
