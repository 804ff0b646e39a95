"""Base aggregates of the fact table, from which all reports are derived.

Facts are pre-aggregated by key before joining a dimension. This avoids shuffling the fact table,
reduces a hot key to one row per task, and keeps both sides of the join dimension-sized. A fact
counts once per matching dimension row; that fan-out is applied here as a multiplier.
"""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    grouping,
    when,
)

from tillroll.functions.measures import is_finite, mean_rating, money_sum, safe_divide
from tillroll.operators.lookup import Lookup, join_lookup
from tillroll.plans.star.stored import Star
from tillroll.workspace import materialise, run_concurrently

MEASURES = ("sales", "revenue", "priced_sales", "quantity")

_LOW_CARDINALITY_KEYS = ("date_id", "store_id", "supplier_id", "review_rating")


def build_measure_aggs() -> list[Column]:
    """Build the ``MEASURES`` aggregations over facts. All are additive; means derive from them."""
    return [
        expr("count(transaction_id) AS sales"),
        money_sum("revenue").alias("revenue"),
        expr("count(revenue) AS priced_sales"),
        expr("sum(quantity) AS quantity"),
    ]


def build_rollup_aggs(*extra_measures: str) -> list[Column]:
    """Build the sums that roll up pre-aggregated ``MEASURES`` and ``extra_measures``."""
    return [expr(f"sum({name}) AS {name}") for name in (*MEASURES, *extra_measures)]


def average_rating() -> Column:
    return mean_rating("review_rating").alias("avg_rating")


def per_product(star: Star) -> DataFrame:
    """Return each product ID's measures with dimension row counts per ID, name and category."""
    products_df = star.products.groupBy(
        "product_id", "product_name", "product_category"
    ).agg(
        count("*").alias("copies"),
        count("product_reviews").alias("reviewed_copies"),
        F.max("product_reviews").alias("max_reviews"),
    )
    measures_df = star.facts.groupBy("product_id").agg(
        *build_measure_aggs(), average_rating()
    )
    return join_lookup(products_df, measures_df, ["product_id"], "inner")


def per_category(star: Star) -> DataFrame:
    """Aggregate by category, joining first because distinct transaction counts are not additive."""
    categories_df = star.products.groupBy("product_id", "product_category").count()
    return (
        star.facts_with(Lookup(categories_df, ["product_id"], "inner"))
        .groupBy("product_category")
        .agg(
            money_sum("revenue", times="count").alias("total_revenue"),
            expr("sum(quantity * count) AS total_quantity"),
            count_distinct("transaction_id").alias("sales_count"),
        )
    )


def per_customer(star: Star) -> DataFrame:
    measures_df = star.facts.groupBy("customer_id").agg(*build_measure_aggs())
    return join_lookup(star.customers, measures_df, ["customer_id"], "inner")


def per_month(star: Star, sums: DataFrame | None = None) -> DataFrame:
    daily_df = _select_grouping_set("date_id", star, sums).join(
        star.dates.filter("year IS NOT NULL"), "date_id"
    )
    return daily_df.groupBy("year", "month").agg(*build_rollup_aggs())


def per_store(star: Star, sums: DataFrame | None = None) -> DataFrame:
    return _select_grouping_set("store_id", star, sums).join(star.stores, "store_id")


def per_supplier(star: Star, sums: DataFrame | None = None) -> DataFrame:
    return _select_grouping_set("supplier_id", star, sums).join(
        star.suppliers, "supplier_id"
    )


def per_rating_step(star: Star, sums: DataFrame | None = None) -> DataFrame:
    """Aggregate by 0.1 rating bucket.

    Rounding uses the decimal representation, which is slow, so each distinct value is rounded once.
    """
    ratings_df = _select_grouping_set("review_rating", star, sums).filter(
        is_finite("review_rating")
    )
    return ratings_df.groupBy(F.round("review_rating", 1).alias("rating_group")).agg(
        *build_rollup_aggs()
    )


def sums_by_small_keys(star: Star) -> DataFrame:
    """Compute the grouping sets (``sums``) shared by the four aggregates above in one fact scan."""
    grouping_key = coalesce(
        *(when(grouping(key) == 0, key) for key in _LOW_CARDINALITY_KEYS)
    )
    grouped = star.facts.groupingSets(
        [[key] for key in _LOW_CARDINALITY_KEYS], *_LOW_CARDINALITY_KEYS
    )
    return grouped.agg(
        grouping_key.alias("summed_by"), *_build_measure_aggs_with_unit_price()
    )


Aggregate = Callable[..., DataFrame]

SHARED_AGGREGATES = (per_product, per_customer, sums_by_small_keys)
_DERIVED_AGGREGATES = (per_month, per_store, per_supplier, per_rating_step)


class Totals:
    """Star schema aggregates, built on demand or materialised once for reuse across reports."""

    def __init__(self, star: Star, stored: Mapping[str, DataFrame] | None = None):
        self.star = star
        self._stored = stored or {}

    @classmethod
    def shared(cls, star: Star) -> "Totals":
        steps = {
            agg_fn.__name__: partial(_store, agg_fn, star)
            for agg_fn in SHARED_AGGREGATES
        }
        materialised = run_concurrently(star.lake.spark, steps)
        sums = materialised[sums_by_small_keys.__name__]
        return cls(
            star,
            materialised
            | {agg_fn.__name__: agg_fn(star, sums) for agg_fn in _DERIVED_AGGREGATES},
        )

    def get(self, aggregate: Aggregate) -> DataFrame:
        stored_df = self._stored.get(aggregate.__name__)
        return aggregate(self.star) if stored_df is None else stored_df


def _store(aggregate: Aggregate, star: Star) -> DataFrame:
    return materialise(aggregate(star))


def _build_measure_aggs_with_unit_price() -> list[Column]:
    unit_price = safe_divide("revenue", "quantity")
    return [
        *build_measure_aggs(),
        F.sum(unit_price).alias("unit_price_sum"),
        count(unit_price).alias("unit_price_count"),
    ]


def _select_grouping_set(key: str, star: Star, sums: DataFrame | None) -> DataFrame:
    if sums is None:
        return star.facts.groupBy(key).agg(*_build_measure_aggs_with_unit_price())
    return sums.filter(col("summed_by") == key).drop(
        "summed_by", *set(_LOW_CARDINALITY_KEYS) - {key}
    )
