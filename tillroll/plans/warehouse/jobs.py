"""Jobs that load individual warehouse tables or query the warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import min_by

from tillroll.errors import require_equal
from tillroll.functions.parsing import declared
from tillroll.operators.lookup import Lookup, join_lookup, join_lookups
from tillroll.operators.tables import union_by_name
from tillroll.plans.warehouse import tables
from tillroll.schema import STORE_COLUMNS, SUPPLIER_COLUMNS
from tillroll.sources.intake import Intake
from tillroll.sources.lake import Lake
from tillroll.workspace import run_concurrently


def norm_customer(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load the customer table with the first raw row per customer id, cast to declared types."""
    lake = Lake.for_output(spark, output, "norm_customer")
    return lake.replace("customer", tables.customers(_read_staged_sales(spark, source)))


def norm_seller(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load the seller table with the first raw row per seller id."""
    lake = Lake.for_output(spark, output, "norm_seller")
    return lake.replace("seller", tables.sellers(_read_staged_sales(spark, source)))


def norm_product(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load the product table with the first raw row per product id, cast to declared types."""
    lake = Lake.for_output(spark, output, "norm_product")
    return lake.replace("product", tables.products(_read_staged_sales(spark, source)))


def norm_store(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load the store table with distinct stores, assigning sequential surrogate keys."""
    lake = Lake.for_output(spark, output, "norm_store")
    return lake.replace("store", tables.stores(_read_staged_sales(spark, source)))


def norm_supplier(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load the supplier table with distinct suppliers, assigning sequential surrogate keys."""
    lake = Lake.for_output(spark, output, "norm_supplier")
    return lake.replace("supplier", tables.suppliers(_read_staged_sales(spark, source)))


def norm_sale(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Load every raw row into the sale table with declared types and a gapless sequential id."""
    raw = _read_staged_sales(spark, source)
    lake = Lake.for_output(spark, output, "norm_sale")
    with lake.rewriting("sale"):
        Intake(lake, "sale").start_over(raw)
        sale = lake.replace("sale", tables.build_typed_sales(raw))
    require_equal("rows of the sale table", raw.count(), sale.count())
    return sale


def bridge_seller_store(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load stores and the seller-store bridge; return the bridge with store attributes."""
    raw = _read_staged_sales(spark, source)
    lake = Lake.for_output(spark, output, "bridge_seller_store")
    store = lake.replace("store", tables.stores(raw))
    bridge = lake.replace("seller_store", tables.build_seller_store_bridge(raw, store))
    return join_lookup(bridge, store, ["store_id"], "inner").select(
        *bridge.columns, *STORE_COLUMNS
    )


def bridge_supplier_store(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load suppliers, stores and their bridge; return the bridge with the attributes of both."""
    raw = _read_staged_sales(spark, source)
    lake = Lake.for_output(spark, output, "bridge_supplier_store")
    supplier, store = run_concurrently(
        spark,
        {
            "supplier": lambda: lake.replace("supplier", tables.suppliers(raw)),
            "store": lambda: lake.replace("store", tables.stores(raw)),
        },
    ).values()
    bridge = lake.replace(
        "supplier_store", tables.build_supplier_store_bridge(raw, supplier, store)
    )
    lookups = [
        Lookup(supplier, ["supplier_id"], "inner"),
        Lookup(store, ["store_id"], "inner"),
    ]
    return join_lookups(bridge, lookups).select(
        *bridge.columns, *SUPPLIER_COLUMNS, *STORE_COLUMNS
    )


def bridge_size_check(spark: SparkSession, source: str) -> DataFrame:
    """Report how large the supplier-store bridge would be if joined on name or on phone."""
    raw = _read_staged_sales(spark, source)
    return union_by_name(
        tables.count_bridge_rows(raw, match_on) for match_on in ("name", "phone")
    )


def sale_detail(spark: SparkSession, source: str) -> DataFrame:
    """List every warehouse sale with its customer's first name and its product's name."""
    raw = _read_staged_sales(spark, source)
    sale = tables.build_typed_sales(
        raw, ["sale_customer_id", "sale_product_id", "sale_total_price"]
    ).toDF("sale_id", "customer_id", "product_id", "sale_total_price")
    name_lookups = [
        Lookup(tables.get_first_row_per_key(raw, key, [column]), [key], "inner")
        for key, column in (
            ("customer_id", "customer_first_name"),
            ("product_id", "product_name"),
        )
    ]
    return join_lookups(sale, name_lookups, spread_by="sale_id").select(
        "sale_id", "customer_first_name", "product_name", "sale_total_price"
    )


def warehouse_category_revenue(spark: SparkSession, source: str) -> DataFrame:
    """Return warehouse revenue per product category, counting each sale once.

    A single aggregation computes each product's category and revenue, avoiding a join.
    """
    columns = map(declared, ("sale_product_id", "product_category", "sale_total_price"))
    return (
        _read_staged_sales(spark, source)
        .select("row_id", *columns)
        .dropna(subset=["sale_product_id"])
        .groupBy("sale_product_id")
        .agg(
            min_by("product_category", "row_id").alias("product_category"),
            F.sum("sale_total_price").alias("revenue"),
        )
        .groupBy("product_category")
        .agg(F.sum("revenue").cast("double").alias("total_revenue"))
    )


def _read_staged_sales(spark: SparkSession, source: str) -> DataFrame:
    return Lake(spark, source).read("staged_sales")
