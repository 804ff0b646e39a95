"""Incremental, exactly-once loads into the star schema and the monthly report.

A load is a batch of raw rows not yet applied to a table, as tracked by the table's ``Intake``.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, lit, month, year

from tillroll.functions.parsing import parse_sale_date
from tillroll.operators.tables import ForeignKey, validate_keys, union_by_name
from tillroll.plans.incremental.dimensions import (
    assign_new_surrogate_keys,
    find_new_dimension_rows,
)
from tillroll.plans.reports import catalogue, totals
from tillroll.plans.star import dimensions
from tillroll.plans.star.build import build_one_fact_per_sale, deduplicate_dimension
from tillroll.plans.star.stored import Star
from tillroll.schema import (
    DIMENSION_KEYS,
    STAR_SCHEMAS,
    STORE_ATTRIBUTES,
    SUPPLIER_ATTRIBUTES,
)
from tillroll.sources.intake import Intake
from tillroll.sources.keyed_table import KeyedTable
from tillroll.sources.lake import Lake
from tillroll.workspace import run_concurrently

MONTH_KEY = ("year", "month")
REPORT_TABLE = "monthly_trends"

_NATURAL_KEY_DIMENSIONS = {
    "dim_customer": dimensions.first_customers,
    "dim_product": dimensions.first_products,
}
_SURROGATE_KEY_DIMENSIONS = {
    "dim_store": STORE_ATTRIBUTES,
    "dim_supplier": SUPPLIER_ATTRIBUTES,
    "dim_date": ("full_date",),
}


def seed_star(lake: Lake, source_lake: Lake) -> None:
    """Copy any missing star schema tables, and the fact table's ledger, from the source lake."""
    if not lake.has("fact_sales") and lake.folder != source_lake.folder:
        Intake(lake, "fact_sales").start_like(Intake(source_lake, "fact_sales"))
    run_concurrently(
        lake.spark,
        {name: partial(lake.seed, name, source_lake) for name in STAR_SCHEMAS},
    )


def append_to_star(lake: Lake, flat: DataFrame, load: str) -> DataFrame:
    """Append new dimension rows, then one fact per raw row, and return the appended facts."""

    def extend_dimension(name: str) -> DataFrame:
        existing = lake.read(name)
        key = DIMENSION_KEYS[name]
        if name in _NATURAL_KEY_DIMENSIONS:
            lake.append(
                name,
                find_new_dimension_rows(
                    _NATURAL_KEY_DIMENSIONS[name](flat), existing, key
                ),
            )
            return lake.read(name)
        attributes = _SURROGATE_KEY_DIMENSIONS[name]
        incoming = (
            dimensions.get_distinct_sale_dates(flat)
            if name == "dim_date"
            else flat.select(*attributes)
        )
        lake.append(
            name, assign_new_surrogate_keys(incoming, existing, key, attributes)
        )
        return deduplicate_dimension(lake.read(name), key, attributes)

    dimension_tables = run_concurrently(
        lake.spark, {name: partial(extend_dimension, name) for name in DIMENSION_KEYS}
    )
    facts = lake.append(
        "fact_sales", build_one_fact_per_sale(flat, dimension_tables), load
    )
    foreign_keys = [
        ForeignKey("fact_sales", key, name, key) for name, key in DIMENSION_KEYS.items()
    ]
    validate_keys(Star(lake).tables() | {"fact_sales": facts}, {}, foreign_keys)
    return facts


def aggregate_monthly_measures(flat: DataFrame) -> DataFrame:
    """Aggregate the report's additive measures by month, skipping rows without a valid date."""
    facts = flat.select(
        parse_sale_date().alias("day"),
        col("id").alias("transaction_id"),
        col("sale_total_price").alias("revenue"),
        col("sale_quantity").alias("quantity"),
    )
    by_month = facts.dropna(subset=["day"]).groupBy(
        year("day").alias("year"), month("day").alias("month")
    )
    return by_month.agg(*totals.build_measure_aggs())


def build_monthly_report(monthly_measures: DataFrame, *extra_columns: str) -> DataFrame:
    """Derive the monthly report columns from the aggregated measures."""
    return catalogue.add_sales_metrics(monthly_measures).selectExpr(
        *catalogue.monthly_trends.layout.casts, *extra_columns
    )


def upsert_monthly_report(
    lake: Lake, monthly_measures: DataFrame, batch_id: str
) -> None:
    """Upsert months into the report table, which stores sums and counts alongside the averages."""
    decimal_measures = monthly_measures.withColumn(
        "revenue", col("revenue").cast("decimal(38,2)")
    )
    KeyedTable(lake, REPORT_TABLE, MONTH_KEY).upsert(
        build_monthly_report(decimal_measures, *totals.MEASURES), batch_id
    )


def add_to_months(lake: Lake, flat: DataFrame, load: str) -> None:
    """Merge a load into the report table, writing only the affected months."""
    existing = KeyedTable(lake, REPORT_TABLE, MONTH_KEY).read()
    affected_months = (
        union_by_name(
            [existing, aggregate_monthly_measures(flat).withColumn("is_new", lit(True))]
        )
        .groupBy(*MONTH_KEY)
        .agg(*totals.build_rollup_aggs(), bool_or("is_new").alias("is_new"))
        .filter("is_new")
    )
    upsert_monthly_report(lake, affected_months, load)


def read_monthly_report(lake: Lake) -> DataFrame:
    return KeyedTable(lake, REPORT_TABLE, MONTH_KEY).read().drop(*totals.MEASURES)


def star_incremental_load(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Append new raw rows, including late-arriving sales, to the star, preserving existing ids.

    Returns the facts that were appended, or those of the latest load if nothing was new.
    """
    source_lake = Lake(spark, source)
    lake = Lake.for_output(spark, output, "star_incremental_load")
    seed_star(lake, source_lake)
    flat = source_lake.read("flat_sales")
    load_ids = Intake(lake, "fact_sales").apply_new(flat, partial(append_to_star, lake))
    return lake.read_batch("fact_sales", *load_ids)


def monthly_trends_refresh(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Incrementally refresh the monthly report, writing only the months affected by new raw rows.

    Historical facts are read only once, when the report is initialised. ``refreshed`` flags the
    months affected by the latest load.
    """
    source_lake = Lake(spark, source)
    lake = Lake.for_output(spark, output, "monthly_trends_refresh")
    intake = Intake(lake, REPORT_TABLE)
    initialize_report(intake, source_lake)
    load_ids = intake.apply_new(
        source_lake.read("flat_sales"), partial(add_to_months, lake)
    )
    refreshed_months = (
        lake.read_batch(REPORT_TABLE, *load_ids)
        .selectExpr(*MONTH_KEY, "true AS refreshed")
        .distinct()
    )
    return (
        read_monthly_report(lake)
        .join(refreshed_months, list(MONTH_KEY), "left")
        .fillna(False, ["refreshed"])
    )


def initialize_report(intake: Intake, source_lake: Lake) -> None:
    """Backfill a missing report from the source star and mark that star's raw rows as applied."""
    if not intake.lake.has(REPORT_TABLE):
        intake.start_like(Intake(source_lake, "fact_sales"))
        upsert_monthly_report(
            intake.lake, totals.per_month(Star(source_lake)), "history"
        )
