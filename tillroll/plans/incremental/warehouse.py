"""Incremental loads into the normalised warehouse, with the same result as a full reload.

Only store and supplier ids differ, because existing surrogate keys are preserved. Loads must be
applied in order. Earlier raw rows are not needed, and only the ids of earlier sales are read.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.lookup import Lookup, join_lookup, join_lookups
from tillroll.operators.tables import (
    create_empty_df,
    validate_keys,
    row_counts,
    union_by_name,
)
from tillroll.plans.incremental.dimensions import (
    assign_new_surrogate_keys,
    get_next_id,
    find_new_dimension_rows,
)
from tillroll.plans.warehouse import tables
from tillroll.plans.warehouse.stored import Warehouse
from tillroll.schema import STORE_COLUMNS, SUPPLIER_COLUMNS
from tillroll.sources.intake import Intake
from tillroll.sources.lake import Lake
from tillroll.workspace import materialise, run_concurrently

_NATURAL_KEY_TABLES = {
    "customer": tables.customers,
    "seller": tables.sellers,
    "product": tables.products,
}
_SURROGATE_KEY_TABLES = {"store": STORE_COLUMNS, "supplier": SUPPLIER_COLUMNS}


def append_to_warehouse(lake: Lake, raw: DataFrame, load: str) -> None:
    """Append new rows to all eight tables, entity tables first, and validate their keys."""
    entity_tasks = {
        name: partial(_extend, raw, lake, name, load)
        for name in _NATURAL_KEY_TABLES | _SURROGATE_KEY_TABLES
    }
    added = run_concurrently(lake.spark, entity_tasks)
    child_batches = run_concurrently(
        lake.spark,
        {
            "sale": partial(_append_sales, raw, lake, load),
            "seller_store": partial(_link_sellers, raw, lake, added, load),
            "supplier_store": partial(_link_suppliers, raw, lake, added, load),
        },
    )
    entities = {name: lake.read(name) for name in added}
    validate_keys(entities | child_batches, tables.PRIMARY_KEYS, tables.FOREIGN_KEYS)


def warehouse_incremental_load(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load unprocessed staging rows into the warehouse and return each table's row count.

    Existing customers, sellers and products are not updated, and sequential ids continue from the
    current maximum. If ``output`` has no warehouse yet, it is seeded from the dump in ``source``,
    or created empty if there is no dump.
    """
    source_warehouse = Warehouse(spark, source)
    lake = Lake.for_output(spark, output, "warehouse_incremental_load")

    def seed_table(name: str) -> None:
        if not lake.has(name):
            initial_rows = (
                source_warehouse.read(name)
                if source_warehouse.is_dump
                else create_empty_df(spark, tables.schema(name))
            )
            lake.swap(name, initial_rows)

    # Seed the sale table last, because a folder that contains it is no longer treated as a dump.
    other_tables = tables.PRIMARY_KEYS.keys() - {"sale"}
    run_concurrently(spark, {name: partial(seed_table, name) for name in other_tables})
    seed_table("sale")
    raw = source_warehouse.lake.read("staged_sales")
    Intake(lake, "sale").apply_new(raw, partial(append_to_warehouse, lake))
    return row_counts({name: lake.read(name) for name in tables.PRIMARY_KEYS})


def _extend(raw: DataFrame, lake: Lake, name: str, load: str) -> DataFrame:
    """Append and return the load's new entities, reusing any batch from an interrupted run."""
    existing, key = lake.read(name), f"{name}_id"
    if name in _NATURAL_KEY_TABLES:
        return lake.append(
            name,
            find_new_dimension_rows(_NATURAL_KEY_TABLES[name](raw), existing, key),
            load,
        )
    incoming = tables.get_distinct_attributes(raw, _SURROGATE_KEY_TABLES[name])
    return lake.append(
        name,
        assign_new_surrogate_keys(incoming, existing, key, _SURROGATE_KEY_TABLES[name]),
        load,
    )


def _append_sales(raw: DataFrame, lake: Lake, load: str) -> DataFrame:
    if lake.has_batch("sale", load):
        return lake.read_batch("sale", load)
    return lake.append(
        "sale",
        tables.build_typed_sales(raw, start=get_next_id(lake.read("sale"), "sale_id")),
        load,
    )


def _link_sellers(
    raw: DataFrame, lake: Lake, added: dict[str, DataFrame], load: str
) -> DataFrame:
    existing_links = _find_links_by_phone(
        lake, "seller_store", "store", added["store"]
    ).selectExpr("string(seller_id) AS sale_seller_id", "store_phone")
    key_pairs = union_by_name([raw.select(*existing_links.columns), existing_links])
    links = tables.build_seller_store_bridge(key_pairs, lake.read("store"))
    return _append_new_links(lake, "seller_store", links, load)


def _link_suppliers(
    raw: DataFrame, lake: Lake, added: dict[str, DataFrame], load: str
) -> DataFrame:
    existing_links = [
        _find_links_by_phone(lake, "supplier_store", entity, added[entity])
        for entity in _SURROGATE_KEY_TABLES
    ]
    key_pairs = union_by_name(
        df.select("supplier_phone", "store_phone") for df in (raw, *existing_links)
    )
    links = tables.build_supplier_store_bridge(
        key_pairs, lake.read("supplier"), lake.read("store")
    )
    return _append_new_links(lake, "supplier_store", links, load)


def _find_links_by_phone(
    lake: Lake, bridge_table: str, entity: str, new_rows: DataFrame
) -> DataFrame:
    """Return bridge rows whose ``entity`` shares a phone with a new row, joined to both entities."""
    phones = new_rows.select(f"{entity}_phone").distinct()
    matching_ids = join_lookup(
        lake.read(entity), phones, phones.columns, "left_semi"
    ).select(f"{entity}_id")
    links = join_lookup(
        lake.read(bridge_table),
        materialise(matching_ids),
        matching_ids.columns,
        "left_semi",
    )
    entity_lookups = [
        Lookup(lake.read(name), [f"{name}_id"], "inner")
        for name in bridge_table.split("_")
    ]
    return join_lookups(materialise(links), entity_lookups)


def _append_new_links(
    lake: Lake, bridge_table: str, links: DataFrame, load: str
) -> DataFrame:
    return lake.append(
        bridge_table,
        links.join(lake.read(bridge_table), links.columns, "left_anti"),
        load,
    )
