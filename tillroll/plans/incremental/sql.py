"""DuckDB reference queries for the first-run results of the incremental jobs."""

from tillroll.functions.sql import (
    PARSED_SALE_DATE,
    cast_to_declared_type,
    format_columns,
)
from tillroll.plans.ingest.sql import LOAD_LEDGER, TEXT_ROWS
from tillroll.plans.reports.sql import SALES_METRICS
from tillroll.plans.star.sql import (
    FACT_COLUMNS,
    STORE_JOIN_CONDITION,
    SUPPLIER_JOIN_CONDITION,
)
from tillroll.plans.warehouse import sql as warehouse
from tillroll.schema import (
    CUSTOMER_ATTRIBUTES,
    PRODUCT_ATTRIBUTES,
    STORE_ATTRIBUTES,
    SUPPLIER_ATTRIBUTES,
)

_DATED_SALES = f"(SELECT *, {PARSED_SALE_DATE} AS full_date FROM flat_sales)"


def _build_extended_dimension_sql(
    entity: str, attributes, predicate: str = "true"
) -> str:
    return f"""
        SELECT {entity}_id, {format_columns(attributes)}, false AS is_new FROM dim_{entity}
        UNION ALL
        SELECT (SELECT coalesce(max({entity}_id), 0) FROM dim_{entity})
               + row_number() OVER (ORDER BY {format_columns(attributes, "{} NULLS FIRST")}), *, true
        FROM (SELECT {format_columns(attributes)} FROM {_DATED_SALES} WHERE {predicate}
              EXCEPT SELECT {format_columns(attributes)} FROM dim_{entity})
    """


CUSTOMERS_AFTER_INSERT = f"""
SELECT *, false AS inserted FROM dim_customer
UNION ALL
SELECT sale_customer_id, {format_columns(CUSTOMER_ATTRIBUTES)}, true
FROM flat_sales ANTI JOIN dim_customer ON customer_id = sale_customer_id
WHERE sale_customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sale_customer_id ORDER BY row_id) = 1
"""

PRODUCTS_AFTER_MERGE = f"""
WITH held AS (
    FROM dim_product WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY product_id
        ORDER BY product_reviews DESC, product_rating DESC, product_name, product_category) = 1),
sent AS (
    SELECT * REPLACE (product_rating::DOUBLE AS product_rating)
    FROM flat_sales WHERE sale_product_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY sale_product_id ORDER BY loaded_at DESC, row_id DESC) = 1)
SELECT coalesce(product_id, sale_product_id) AS product_id,
       {format_columns(PRODUCT_ATTRIBUTES, "if(row_id IS NULL, held.{}, sent.{}) AS {}")},
       CASE WHEN held.product_id IS NULL THEN 'inserted'
            WHEN row_id IS NULL THEN 'kept'
            WHEN {format_columns(PRODUCT_ATTRIBUTES, "held.{} IS NOT DISTINCT FROM sent.{}", " AND ")}
            THEN 'unchanged' ELSE 'updated' END AS action
FROM held FULL JOIN sent ON product_id = sale_product_id
"""

EXTENDED_STORES = _build_extended_dimension_sql("store", STORE_ATTRIBUTES)

APPENDED_FACTS = f"""
SELECT {FACT_COLUMNS}
FROM {_DATED_SALES} sale
JOIN ({EXTENDED_STORES}) store ON {STORE_JOIN_CONDITION}
JOIN ({_build_extended_dimension_sql("supplier", SUPPLIER_ATTRIBUTES)}) supplier ON {SUPPLIER_JOIN_CONDITION}
LEFT JOIN ({_build_extended_dimension_sql("date", ["full_date"], "full_date IS NOT NULL")}) USING (full_date)
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY store_id, supplier_id, date_id) = 1
"""

REFRESHED_TRENDS = f"""
SELECT year, month, {SALES_METRICS}, bool_or(is_new) AS refreshed
FROM (
    SELECT year, month, transaction_id, revenue, quantity, false AS is_new
    FROM fact_sales JOIN dim_date USING (date_id)
    UNION ALL
    SELECT year(full_date)::INT, month(full_date)::INT, id, sale_total_price, sale_quantity, true
    FROM {_DATED_SALES})
WHERE year IS NOT NULL
GROUP BY ALL
"""


def _build_scd2_sql(key: str, attributes, predicate: str = "true") -> str:
    change_condition = format_columns(
        attributes, "{} IS DISTINCT FROM lag({}) OVER loads", " OR "
    )
    return f"""
        WITH sightings AS (
            FROM flat_sales WHERE sale_{key} IS NOT NULL AND {predicate}
            QUALIFY row_id = max(row_id) OVER (PARTITION BY sale_{key}, loaded_at)),
        changes AS (
            FROM sightings WINDOW loads AS (PARTITION BY sale_{key} ORDER BY loaded_at)
            QUALIFY row_number() OVER loads = 1 OR {change_condition})
        SELECT sale_{key} AS {key}, (row_number() OVER spans)::INT AS version,
               {format_columns(attributes)}, loaded_at AS valid_from,
               lead(loaded_at) OVER spans AS valid_to, valid_to IS NULL AS is_current
        FROM changes WINDOW spans AS (PARTITION BY sale_{key} ORDER BY loaded_at)
    """


CUSTOMER_VERSIONS = _build_scd2_sql("customer_id", CUSTOMER_ATTRIBUTES)
PRICE_VERSIONS = _build_scd2_sql(
    "product_id", ["product_price"], "product_price IS NOT NULL"
)

RELEASED_SALES = f"""
WITH found AS (
    SELECT sale.*, store_id, supplier_id,
           store_id IS NOT NULL AND supplier_id IS NOT NULL AS released
    FROM {_DATED_SALES} sale
    LEFT JOIN dim_store store ON {STORE_JOIN_CONDITION} LEFT JOIN dim_supplier supplier ON {SUPPLIER_JOIN_CONDITION}
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY store_id, supplier_id) = 1),
days AS (
    SELECT full_date, min(date_id) AS date_id FROM dim_date GROUP BY ALL
    UNION ALL
    SELECT full_date,
           (SELECT coalesce(max(date_id), 0) FROM dim_date) + row_number() OVER (ORDER BY full_date)
    FROM (SELECT full_date FROM found WHERE released EXCEPT SELECT full_date FROM dim_date))
SELECT row_id, released, * EXCLUDE (row_id, released)
FROM (
    SELECT released, {FACT_COLUMNS}
    FROM found LEFT JOIN days ON released AND found.full_date = days.full_date)
"""

DAILY_TRENDS = f"""
SELECT year(sold)::INT AS year, month(sold)::INT AS month, {SALES_METRICS}, count(*) AS fact_rows
FROM (
    SELECT {PARSED_SALE_DATE} AS sold, {cast_to_declared_type("id")} AS transaction_id,
           {cast_to_declared_type("sale_total_price")} AS revenue, {cast_to_declared_type("sale_quantity")} AS quantity
    FROM ({TEXT_ROWS}) JOIN ({LOAD_LEDGER}) USING (file_name) WHERE status = 'loaded')
WHERE sold IS NOT NULL
GROUP BY ALL
"""


def _build_appended_table_sql(entity: str, incoming_sql: str) -> str:
    return f"""
        FROM wh_{entity} UNION ALL BY NAME
        SELECT (SELECT coalesce(max({entity}_id), 0) FROM wh_{entity}) + row_number() OVER ()
               AS {entity}_id, *
        FROM (SELECT * EXCLUDE ({entity}_id) FROM ({incoming_sql})
              EXCEPT SELECT * EXCLUDE ({entity}_id) FROM wh_{entity})
    """


_TABLES_AFTER_APPEND = {
    "customer": f"SELECT #1 FROM wh_customer UNION SELECT #1 FROM ({warehouse.CUSTOMERS})",
    "seller": f"SELECT #1 FROM wh_seller UNION SELECT #1 FROM ({warehouse.SELLERS})",
    "product": f"SELECT #1 FROM wh_product UNION SELECT #1 FROM ({warehouse.PRODUCTS})",
    "store": _build_appended_table_sql("store", warehouse.STORES),
    "supplier": _build_appended_table_sql("supplier", warehouse.SUPPLIERS),
    "sale": "SELECT 1 FROM wh_sale UNION ALL SELECT 1 FROM staged_sales",
    "seller_store": f"""
        SELECT seller_id, store_id FROM wh_store_link WHERE seller_id IS NOT NULL
        UNION
        SELECT seller_id, store_id
        FROM (SELECT {cast_to_declared_type("sale_seller_id")} AS seller_id, store_phone FROM staged_sales
              UNION
              SELECT seller_id, store_phone
              FROM wh_store_link JOIN seller USING (seller_id) JOIN store USING (store_id)
              WHERE store_phone IN (
                     SELECT store_phone FROM store ANTI JOIN wh_store USING (store_id)))
        JOIN store USING (store_phone) WHERE seller_id IS NOT NULL
    """,
    "supplier_store": """
        SELECT supplier_id, store_id FROM wh_store_link WHERE supplier_id IS NOT NULL
        UNION
        SELECT supplier_id, store_id
        FROM (SELECT supplier_phone, store_phone FROM staged_sales
              UNION
              SELECT supplier_phone, store_phone
              FROM wh_store_link JOIN supplier USING (supplier_id) JOIN store USING (store_id)
              WHERE store_phone IN (
                     SELECT store_phone FROM store ANTI JOIN wh_store USING (store_id))
                 OR supplier_phone IN (
                     SELECT supplier_phone FROM supplier ANTI JOIN wh_supplier USING (supplier_id)))
        JOIN supplier USING (supplier_phone) JOIN store USING (store_phone)
    """,
}

TABLE_SIZES_AFTER_APPEND = f"""
WITH {", ".join(f"{name} AS ({query})" for name, query in _TABLES_AFTER_APPEND.items())}
{format_columns(_TABLES_AFTER_APPEND, "SELECT '{}' AS table_name, count(*) AS row_count FROM {}", " UNION ALL ")}
"""
