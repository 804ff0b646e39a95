"""Slowly changing dimension (SCD Type 2) history for customers and list prices."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct

from tillroll.operators.ordered import add_window_columns
from tillroll.schema import CUSTOMER_ATTRIBUTES
from tillroll.sources.lake import Lake


def build_scd2_history(
    sales_df: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Build one version per ``sale_<key>`` and run of consecutive loads with unchanged attributes.

    Ties on ``loaded_at`` are resolved by the highest ``row_id``. Reverting to earlier values
    creates a new version.
    """
    snapshots_df = (
        sales_df.dropna(subset=[f"sale_{key}"])
        .groupBy(col(f"sale_{key}").alias(key), "loaded_at")
        .agg(max_by(struct(*attributes), "row_id").alias("details"))
    )
    lagged_df = add_window_columns(
        snapshots_df, [key], ["loaded_at"], previous={"before": "details"}
    )
    changes_df = lagged_df.filter("before IS DISTINCT FROM details").drop("before")
    versions_df = add_window_columns(
        changes_df,
        [key],
        ["loaded_at"],
        running={"version": "1"},
        following={"valid_to": "loaded_at"},
    )
    return versions_df.selectExpr(
        key,
        "int(version) AS version",
        "details.*",
        "loaded_at AS valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )


def customer_history(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the history of each customer's name and country, with each version's validity period."""
    history_df = build_scd2_history(
        Lake(spark, source).read("flat_sales"), "customer_id", CUSTOMER_ATTRIBUTES
    )
    return Lake.for_output(spark, output, "customer_history").replace(
        "customer_history", history_df
    )


def product_price_history(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the history of each product's list price; the warehouse keeps only the first price.

    Sales with a null price are ignored.
    """
    priced_sales_df = (
        Lake(spark, source).read("flat_sales").filter("product_price IS NOT NULL")
    )
    lake = Lake.for_output(spark, output, "product_price_history")
    return lake.replace(
        "price_history",
        build_scd2_history(priced_sales_df, "product_id", ["product_price"]),
    )
