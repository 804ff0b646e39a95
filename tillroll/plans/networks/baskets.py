"""Market basket analysis. A basket is one customer's purchases in one store on one day."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.itemsets import (
    find_frequent_itemsets,
    find_top_cooccurring_items,
)
from tillroll.plans.star.stored import Star
from tillroll.workspace import materialise


def get_basket_items(star: Star) -> DataFrame:
    """Return the distinct products in each basket as (``basket``, ``item``) rows."""
    facts = star.facts_with(
        star.day(), having=["customer_id", "store_id", "product_id"]
    )
    basket_items = facts.selectExpr(
        "struct(customer_id, store_id, full_date) AS basket", "product_id AS item"
    )
    return materialise(basket_items.distinct())


def products_bought_together(
    spark: SparkSession, source: str, count: int = 5, min_baskets: int = 2
) -> DataFrame:
    """Return each product's most frequently co-purchased products, with confidence and lift."""
    cooccurrences = find_top_cooccurring_items(
        get_basket_items(Star.at(spark, source)), count, min_baskets
    )
    return cooccurrences.withColumnsRenamed(
        {"item": "product_id", "partner": "partner_id"}
    )


def frequent_product_sets(
    spark: SparkSession, source: str, min_baskets: int = 5
) -> DataFrame:
    """Find all frequent product itemsets, of any size, as candidates for bundling."""
    return find_frequent_itemsets(
        get_basket_items(Star.at(spark, source)), min_baskets
    ).selectExpr(
        "array_join(cast(items AS array<string>), ',') AS product_ids",
        "size(items) AS set_size",
        "basket_count",
    )
