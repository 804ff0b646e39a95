"""Idempotent dimension loads: insert-ignore, append with new surrogate keys, and upsert."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, desc_nulls_last, lit, struct

from tillroll.operators.lookup import join_null_safe
from tillroll.operators.ordered import add_row_numbers
from tillroll.operators.picking import last_per_key, top_per_group
from tillroll.plans.star.dimensions import first_customers, select_product_records
from tillroll.schema import PRODUCT_ATTRIBUTES, STORE_ATTRIBUTES
from tillroll.sources.lake import Lake


def find_new_dimension_rows(
    incoming_df: DataFrame, existing_df: DataFrame, key: str
) -> DataFrame:
    """Return the incoming rows whose natural key is not already in the dimension."""
    return incoming_df.join(existing_df.select(key).distinct(), key, "left_anti")


def get_next_id(existing_df: DataFrame, key: str) -> int:
    return (existing_df.agg(F.max(key)).first()[0] or 0) + 1


def assign_new_surrogate_keys(
    incoming_df: DataFrame, existing_df: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Return distinct rows not yet in the dimension, with surrogate keys following its maximum."""
    existing_attributes_df = existing_df.select(*attributes)
    new_df = join_null_safe(
        incoming_df.distinct(), existing_attributes_df, attributes, "left_anti"
    )
    return add_row_numbers(new_df, attributes, key, start=get_next_id(existing_df, key))


def merge_products(existing_df: DataFrame, sales_df: DataFrame) -> DataFrame:
    """Upsert products from their latest sale, returning one row per id with the ``action`` taken.

    Existing rows are deduplicated by id, preferring the most reviews and then the highest rating.
    Products without an incoming sale keep their existing values.
    """
    dedup_order = [
        desc_nulls_last("product_reviews"),
        desc_nulls_last("product_rating"),
        asc_nulls_last("product_name"),
        asc_nulls_last("product_category"),
    ]
    deduplicated_df = top_per_group(existing_df, ["product_id"], dedup_order, 1)
    incoming_df = select_product_records(sales_df, "loaded_at", "row_id")
    latest_df = last_per_key(
        incoming_df, ["product_id"], struct("loaded_at", "row_id"), PRODUCT_ATTRIBUTES
    )
    old_df, new_df = (
        df.dropna(subset=["product_id"]).select(
            "product_id", struct(*PRODUCT_ATTRIBUTES).alias(name)
        )
        for name, df in (("old", deduplicated_df), ("new", latest_df))
    )
    action_expr = """
        CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'kept'
             WHEN old = new THEN 'unchanged' ELSE 'updated' END AS action
    """
    merged_df = old_df.join(new_df, "product_id", "full").withColumn(
        "winner", coalesce("new", "old")
    )
    return merged_df.selectExpr("product_id", "winner.*", action_expr)


def customer_insert_ignore(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Append new customers to the customer dimension, leaving existing rows unchanged."""
    source_lake = Lake(spark, source)
    lake = Lake.for_output(spark, output, "customer_insert_ignore")
    existing_df = lake.seed("dim_customer", source_lake)
    new_df = find_new_dimension_rows(
        first_customers(source_lake.read("flat_sales")), existing_df, "customer_id"
    )
    return _union_with_flag(
        existing_df, lake.append("dim_customer", new_df), "inserted"
    )


def store_dimension_extend(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Append new stores to the store dimension, preserving existing surrogate keys."""
    source_lake = Lake(spark, source)
    lake = Lake.for_output(spark, output, "store_dimension_extend")
    existing_df = lake.seed("dim_store", source_lake)
    incoming_df = source_lake.read("flat_sales").select(*STORE_ATTRIBUTES)
    new_df = assign_new_surrogate_keys(
        incoming_df, existing_df, "store_id", STORE_ATTRIBUTES
    )
    return _union_with_flag(existing_df, lake.append("dim_store", new_df), "is_new")


def product_upsert_latest(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Upsert a new load into the product dimension, keeping the latest record for each id.

    The merged table replaces the existing one only after it has been fully written.
    """
    source_lake = Lake(spark, source)
    lake = Lake.for_output(spark, output, "product_upsert_latest")
    existing_df = lake.seed("dim_product", source_lake)
    return lake.swap(
        "dim_product", merge_products(existing_df, source_lake.read("flat_sales"))
    )


def _union_with_flag(
    existing_df: DataFrame, new_df: DataFrame, flag_column: str
) -> DataFrame:
    return existing_df.withColumn(flag_column, lit(False)).unionByName(
        new_df.withColumn(flag_column, lit(True))
    )
