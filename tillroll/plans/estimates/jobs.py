"""Approximate distinct counts, quantiles and hot keys, shuffling sketches instead of raw values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    month,
    percentile_approx,
    when,
    xxhash64,
    year,
)

from tillroll.operators.tables import create_labels_df, union_by_name
from tillroll.plans.quality.profile import unpivot_columns
from tillroll.plans.star.stored import Star
from tillroll.schema import SALE_COLUMNS
from tillroll.sources.lake import Lake

# A HyperLogLog sketch of 2**n buckets has a standard error of 1.04 / sqrt(2**n).
COLUMN_SKETCH_BITS = 14
CUSTOMER_SKETCH_BITS = 13
# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 2_000

FACT_KEYS = ("customer_id", "product_id", "store_id", "supplier_id")


def approx_column_distincts(
    spark: SparkSession, source: str, columns: Sequence[str] = SALE_COLUMNS
) -> DataFrame:
    """Estimate each raw column's cardinality to about 1%, to identify candidate keys."""
    values_df = unpivot_columns(Lake(spark, source).read("staged_sales"), columns)
    # Hash the values first: the sketch ignores empty strings, which count as a value here.
    value_hash = when(col("raw_value").isNotNull(), xxhash64("raw_value"))
    estimate = hll_sketch_estimate(hll_sketch_agg(value_hash, COLUMN_SKETCH_BITS))
    return (
        union_by_name([values_df, create_labels_df(spark, "column_name", columns)])
        .groupBy("column_name")
        .agg(
            count("raw_value").alias("filled_count"),
            estimate.alias("distinct_estimate"),
        )
    )


def customer_sketches(star: Star) -> DataFrame:
    """Compute the fact count and a customer HLL sketch (up to 8 KB) per store country and month."""
    return (
        star.facts_with(star.day(), star.country(), having=["customer_id"])
        .groupBy(
            "store_country",
            year("full_date").alias("year"),
            month("full_date").alias("month"),
        )
        .agg(
            count("*").alias("fact_count"),
            hll_sketch_agg("customer_id", CUSTOMER_SKETCH_BITS).alias("customers"),
        )
    )


def estimate_distinct_customers(sketches_df: DataFrame) -> DataFrame:
    """Merge sketches into monthly and yearly estimates. Yearly rows have a null month.

    A month may have multiple sketches, so an incremental load only needs to append its own.
    """
    year_key = ["store_country", "year"]
    return sketches_df.groupingSets(
        [[*year_key, "month"], year_key], *year_key, "month"
    ).agg(
        F.sum("fact_count").alias("fact_count"),
        hll_sketch_estimate(hll_union_agg("customers")).alias("customer_estimate"),
    )


def approx_customers_by_period(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct customers per store country by month and year, from stored sketches."""
    lake = Lake.for_output(spark, output, "approx_customers_by_period")
    sketches_df = lake.replace(
        "customer_sketches", customer_sketches(Star.at(spark, source))
    )
    return estimate_distinct_customers(sketches_df)


def approx_revenue_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of sale revenue per store country."""
    star = Star.at(spark, source)
    percentiles = (50, 90, 99)
    quantiles = percentile_approx(
        "revenue", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return (
        star.facts_with(star.country(), having=["revenue"])
        .groupBy("store_country")
        .agg(
            count("*").alias("fact_count"),
            *(
                quantiles[i].alias(f"p{percentile}")
                for i, percentile in enumerate(percentiles)
            ),
        )
    )


def approx_hot_keys(spark: SparkSession, source: str, one_in: int = 100) -> DataFrame:
    """Find the customers, products, stores and suppliers with at least ``1 / one_in`` of all sales.

    The first pass uses ``2 * one_in`` counters per column to find candidates, with no false
    negatives. The second pass counts only those candidates, so the returned counts are exact.
    """
    facts_df = Star.at(spark, source).facts
    candidates = facts_df.freqItems(list(FACT_KEYS), support=0.5 / one_in).first()
    candidate_keys_df = facts_df.withColumns(
        {
            key: when(col(key).isin(ids), col(key))
            for key, ids in zip(FACT_KEYS, candidates)
        }
    )
    return (
        candidate_keys_df.unpivot([], list(FACT_KEYS), "key_column", "key_value")
        .filter("key_value IS NOT NULL")
        .groupBy("key_column", "key_value")
        .agg(count("*").alias("count_estimate"))
        .filter(col("count_estimate") * one_in >= facts_df.count())
    )
