"""Allocate revenue to stores through sellers, since warehouse sales have no store key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, year

from tillroll.functions.measures import safe_divide, total
from tillroll.operators.lookup import join_lookup
from tillroll.operators.tables import union_by_name
from tillroll.plans.warehouse.stored import Warehouse
from tillroll.schema import STORE_ATTRIBUTES
from tillroll.workspace import materialise


def allocate_to_stores(
    sale: DataFrame, seller_store: DataFrame, store: DataFrame
) -> DataFrame:
    """Return each store's yearly share of its sellers' sales and revenue.

    Sales are aggregated by seller and year before the bridge join, so sale rows never fan out.
    """
    valid_links = materialise(
        join_lookup(seller_store, store.select("store_id"), ["store_id"], "left_semi")
    )
    seller_totals = sale.groupBy(
        col("sale_seller_id").alias("seller_id"), year("sale_date").alias("year")
    ).agg(count("*").alias("sales"), total("sale_total_price").alias("revenue"))
    store_counts = valid_links.groupBy("seller_id").agg(count("*").alias("stores"))
    divisor = coalesce("stores", lit(1))
    shares = materialise(
        seller_totals.join(store_counts, "seller_id", "left").withColumns(
            {measure: safe_divide(measure, divisor) for measure in ("sales", "revenue")}
        )
    )
    return (
        union_by_name(
            [
                join_lookup(valid_links, shares, ["seller_id"], "inner"),
                shares.filter("stores IS NULL"),
            ]
        )
        .groupBy("store_id", "year")
        .agg(
            F.sum("sales").alias("allocated_sales"),
            F.sum("revenue").alias("allocated_revenue"),
        )
        .join(store, "store_id", "left")
        .select(
            "store_id",
            "year",
            *STORE_ATTRIBUTES,
            "allocated_sales",
            "allocated_revenue"
        )
    )


def warehouse_store_allocation(spark: SparkSession, source: str) -> DataFrame:
    """Allocate each warehouse sale evenly across its seller's stores and sum the shares by year.

    A sale without a seller or a known store is allocated in full to a null ``store_id``, so the
    allocations reconcile with the warehouse's sale count and revenue.
    """
    warehouse = Warehouse(spark, source)
    return allocate_to_stores(*map(warehouse.read, ("sale", "seller_store", "store")))
