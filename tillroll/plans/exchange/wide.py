"""Denormalize the star schema into one wide table that consumers can query without joins."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillroll.errors import require_equal
from tillroll.functions.ordering import sort_key
from tillroll.operators.lookup import Lookup
from tillroll.operators.picking import first_per_key
from tillroll.plans.star.stored import Star
from tillroll.schema import CUSTOMER_ATTRIBUTES, STORE_ATTRIBUTES
from tillroll.sources.lake import Lake


def denormalize_facts(star: Star) -> DataFrame:
    """Return one row per fact, joined to its dimension attributes.

    Customers and products are deduplicated by id, keeping the first row in lexicographic order.
    """
    product_columns = ("product_name", "product_category")
    supplier_columns = ("supplier_name", "supplier_country")
    date_columns = ("full_date", "year", "month")

    def build_deduplicated_lookup(
        dim_df: DataFrame, key: str, attributes: tuple[str, ...]
    ) -> Lookup:
        return Lookup(
            first_per_key(dim_df, [key], sort_key(*attributes), attributes), [key]
        )

    wide_df = star.facts_with(
        build_deduplicated_lookup(star.customers, "customer_id", CUSTOMER_ATTRIBUTES),
        build_deduplicated_lookup(star.products, "product_id", product_columns),
        Lookup(star.stores, ["store_id"]),
        Lookup(
            star.suppliers.select("supplier_id", *supplier_columns), ["supplier_id"]
        ),
        Lookup(star.dates.select("date_id", *date_columns), ["date_id"]),
    )
    fact_columns = (
        "transaction_id",
        "customer_id",
        "product_id",
        "revenue",
        "quantity",
    )
    return wide_df.select(
        *fact_columns,
        *CUSTOMER_ATTRIBUTES,
        *product_columns,
        *STORE_ATTRIBUTES,
        *supplier_columns,
        *date_columns
    )


def star_wide_export(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write all facts with their dimension attributes, partitioned by year and month.

    Rebalancing produces evenly sized files per month and spreads large months across many tasks.
    """
    star = Star.at(spark, source)
    partition_columns = ("year", "month")
    wide_df = denormalize_facts(star).hint("rebalance", *map(col, partition_columns))
    exported_df = Lake.for_output(spark, output, "star_wide_export").replace(
        "wide_sales", wide_df, partition_columns
    )
    require_equal("rows of the export", star.facts.count(), exported_df.count())
    return exported_df
