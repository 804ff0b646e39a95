"""DuckDB reference queries for the warehouse jobs."""

from tillroll.functions.sql import cast_to_declared_type, format_columns
from tillroll.plans.ingest.sql import TEXT_ROWS
from tillroll.plans.warehouse import tables
from tillroll.schema import (
    SALE_COLUMNS,
    SALE_RECORD,
    STORE_COLUMNS,
    SUPPLIER_COLUMNS,
    SaleColumn,
)


def _build_casts_sql(columns) -> str:
    return ", ".join(f"{cast_to_declared_type(name)} AS {name}" for name in columns)


def _build_first_rows_sql(key: str, columns) -> str:
    return f"""
        SELECT {cast_to_declared_type(f"sale_{key}")} AS {key}, {_build_casts_sql(columns)} FROM staged_sales
        WHERE {key} IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY row_id) = 1
    """


def _build_surrogate_key_sql(key: str, columns) -> str:
    return f"""
        SELECT row_number() OVER (ORDER BY {format_columns(columns, "{} NULLS FIRST")}) AS {key}, *
        FROM (SELECT DISTINCT {_build_casts_sql(columns)} FROM staged_sales)
    """


def _build_rejected_values_sql(column: SaleColumn) -> str:
    name = column.name
    is_invalid = f"{name} IS NOT NULL AND {cast_to_declared_type(name)} IS NULL"
    reason = "'bad_date'"
    if column.is_text:
        is_invalid = f"{name} <> {cast_to_declared_type(name)}"
        reason = "'too_long'"
    elif column.is_number:
        fraction_pattern = "([.][0-9]+)?" if column.type.startswith("decimal") else ""
        is_well_formed = (
            f"regexp_full_match({name}, ' *[+-]?[0-9]+{fraction_pattern} *')"
        )
        reason = f"if({is_well_formed}, 'out_of_range', 'bad_number')"
    return f"""
        SELECT row_id, '{name}' AS column_name, {name} AS raw_value, {reason} AS reason
        FROM staged_sales WHERE {is_invalid}
    """


def _build_bridge_size_sql(match_on: str) -> str:
    supplier_key = f"supplier_{match_on}"
    store_key = f"store_{match_on}"
    return f"""
        SELECT '{match_on}' AS match_on, count(*) AS pair_count,
               coalesce(sum(size), 0)::BIGINT AS bridge_rows, coalesce(max(size), 0) AS largest_pair
        FROM (
            SELECT count(supplier_id + store_id) AS size
            FROM (SELECT DISTINCT {supplier_key}, {store_key} FROM staged_sales
                  WHERE {supplier_key} IS NOT NULL AND {store_key} IS NOT NULL)
            LEFT JOIN ({SUPPLIERS}) USING ({supplier_key}) LEFT JOIN ({STORES}) USING ({store_key})
            GROUP BY {supplier_key}, {store_key})
    """


_CAST_FAILURE_COUNT = " + ".join(
    f"({column.name} IS NOT NULL AND {cast_to_declared_type(column.name)} IS NULL)::INT"
    for column in SALE_RECORD
    if not column.is_text
)

TYPED_SALES = f"""
SELECT row_id, {_build_casts_sql(SALE_COLUMNS)}, {_CAST_FAILURE_COUNT} AS unreadable_count FROM staged_sales
"""
REJECTED_VALUES = " UNION ALL ".join(map(_build_rejected_values_sql, SALE_RECORD))

CUSTOMERS = _build_first_rows_sql("customer_id", tables.CUSTOMER_COLUMNS)
SELLERS = _build_first_rows_sql("seller_id", tables.SELLER_COLUMNS)
PRODUCTS = _build_first_rows_sql("product_id", tables.PRODUCT_COLUMNS)
STORES = _build_surrogate_key_sql("store_id", STORE_COLUMNS)
SUPPLIERS = _build_surrogate_key_sql("supplier_id", SUPPLIER_COLUMNS)

SALES = f"""
SELECT row_number() OVER (ORDER BY row_id) AS sale_id, {_build_casts_sql(tables.SALE_COLUMNS)}
FROM staged_sales
"""

SELLER_STORES = f"""
SELECT DISTINCT {cast_to_declared_type("sale_seller_id")} AS seller_id, store.*
FROM staged_sales JOIN ({STORES}) store USING (store_phone)
WHERE seller_id IS NOT NULL
"""

SUPPLIER_STORES = f"""
SELECT DISTINCT supplier_id, store_id, supplier.* EXCLUDE (supplier_id), store.* EXCLUDE (store_id)
FROM staged_sales
JOIN ({SUPPLIERS}) supplier USING (supplier_phone) JOIN ({STORES}) store USING (store_phone)
"""

BRIDGE_SIZES = (
    f"{_build_bridge_size_sql('name')} UNION ALL {_build_bridge_size_sql('phone')}"
)

SALE_DETAILS = f"""
SELECT sale_id, customer_first_name, product_name, sale_total_price
FROM ({SALES})
JOIN ({CUSTOMERS}) ON customer_id = sale_customer_id
JOIN ({PRODUCTS}) ON product_id = sale_product_id
"""

CATEGORY_REVENUE = f"""
SELECT product_category, sum(sale_total_price)::DOUBLE AS total_revenue
FROM ({SALES}) JOIN ({PRODUCTS}) ON product_id = sale_product_id
GROUP BY product_category
"""

TABLE_SIZES = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM ({query})"
    for name, query in {
        "customer": CUSTOMERS,
        "seller": SELLERS,
        "product": PRODUCTS,
        "store": STORES,
        "supplier": SUPPLIERS,
        "sale": SALES,
        "seller_store": SELLER_STORES,
        "supplier_store": SUPPLIER_STORES,
    }.items()
)

TABLE_SIZES_FROM_FILES = f"""
WITH staged_sales AS MATERIALIZED (SELECT row_number() OVER () AS row_id, * FROM ({TEXT_ROWS}))
SELECT 'raw' AS table_name, count(*) AS row_count FROM staged_sales UNION ALL {TABLE_SIZES}
"""

ALLOCATED_SALES = """
SELECT store_id, year(sale_date)::INT AS year, store_name, store_city, store_country,
       sum(share) AS allocated_sales,
       fsum(share * coalesce(sale_total_price, 0)) AS allocated_revenue
FROM (
    SELECT *, 1 / count(*) OVER (PARTITION BY sale_id) AS share
    FROM wh_sale
    LEFT JOIN (
        SELECT DISTINCT seller_id, wh_store.* FROM wh_store_link JOIN wh_store USING (store_id)
    ) ON seller_id = sale_seller_id)
GROUP BY ALL
"""
