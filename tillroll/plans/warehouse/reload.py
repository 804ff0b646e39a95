"""Full refresh of the warehouse in a single run."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.tables import validate_keys, row_counts
from tillroll.plans.ingest.text_load import load_as_text
from tillroll.plans.warehouse import tables
from tillroll.plans.warehouse.typed import unreadable_values
from tillroll.sources.drop_folder import read_drop_folder
from tillroll.sources.intake import Intake
from tillroll.sources.lake import Lake
from tillroll.workspace import run_concurrently, temporary_steps


def rebuild_warehouse(raw: DataFrame, lake: Lake) -> dict[str, DataFrame]:
    """Overwrite the eight warehouse tables, validate their keys, and return the tables.

    Also overwrites ``unreadable_values``. Entities are written before the tables that reference
    them. Every table, including its ids, depends only on the raw rows, so the rebuild is
    idempotent and safe to rerun after an interruption.
    """
    with lake.rewriting(*tables.PRIMARY_KEYS), temporary_steps():
        warehouse = _replace_tables(raw, lake)
        validate_keys(warehouse, tables.PRIMARY_KEYS, tables.FOREIGN_KEYS)
        return warehouse


def _replace_tables(raw: DataFrame, lake: Lake) -> dict[str, DataFrame]:
    entities = run_concurrently(
        lake.spark,
        {
            "customer": lambda: lake.replace("customer", tables.customers(raw)),
            "seller": lambda: lake.replace("seller", tables.sellers(raw)),
            "product": lambda: lake.replace("product", tables.products(raw)),
            "store": lambda: lake.replace("store", tables.stores(raw)),
            "supplier": lambda: lake.replace("supplier", tables.suppliers(raw)),
            "unreadable": lambda: lake.replace(
                "unreadable_values", unreadable_values(raw)
            ),
            "claims": lambda: Intake(lake, "sale").start_over(raw),
        },
    )
    del entities["unreadable"], entities["claims"]
    store = entities["store"]
    supplier = entities["supplier"]
    child_tables = run_concurrently(
        lake.spark,
        {
            "sale": lambda: lake.replace("sale", tables.build_typed_sales(raw)),
            "seller_store": lambda: lake.replace(
                "seller_store", tables.build_seller_store_bridge(raw, store)
            ),
            "supplier_store": lambda: lake.replace(
                "supplier_store",
                tables.build_supplier_store_bridge(raw, supplier, store),
            ),
        },
    )
    return entities | child_tables


def warehouse_reload(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Reload the eight warehouse tables from the all-text raw table and return their row counts."""
    lake = Lake.for_output(spark, output, "warehouse_reload")
    return row_counts(rebuild_warehouse(Lake(spark, source).read("staged_sales"), lake))


def warehouse_from_files(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build the warehouse from a drop folder and return the raw and warehouse table row counts."""
    lake = Lake.for_output(spark, output, "warehouse_from_files")
    raw = load_as_text(read_drop_folder(spark, source), lake)
    return row_counts({"raw": raw, **rebuild_warehouse(raw, lake)})
