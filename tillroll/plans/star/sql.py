"""DuckDB reference queries for the star schema jobs."""

from tillroll.functions.sql import PARSED_SALE_DATE, format_columns
from tillroll.plans.star.repair import LABEL_COLUMNS
from tillroll.schema import STORE_ATTRIBUTES, SUPPLIER_ATTRIBUTES

FACT_COLUMNS = """
row_id, id AS transaction_id, sale_customer_id AS customer_id, sale_product_id AS product_id,
store_id, supplier_id, date_id, sale_total_price AS revenue, sale_quantity AS quantity,
product_rating::DOUBLE AS review_rating
"""
STORE_JOIN_CONDITION = format_columns(
    STORE_ATTRIBUTES, "sale.{} IS NOT DISTINCT FROM store.{}", " AND "
)
SUPPLIER_JOIN_CONDITION = format_columns(
    SUPPLIER_ATTRIBUTES, "sale.{} IS NOT DISTINCT FROM supplier.{}", " AND "
)

CUSTOMER_DIMENSION = """
SELECT DISTINCT
    sale_customer_id AS customer_id, customer_first_name, customer_last_name, customer_country
FROM flat_sales
"""

PRODUCT_DIMENSION = """
SELECT DISTINCT sale_product_id AS product_id, product_name, product_category,
                product_rating::DOUBLE AS product_rating, product_reviews
FROM flat_sales
"""

STORE_DIMENSION = f"""
SELECT row_number() OVER (ORDER BY {format_columns(STORE_ATTRIBUTES, "{} NULLS FIRST")}) AS store_id, *
FROM (SELECT DISTINCT {format_columns(STORE_ATTRIBUTES)} FROM flat_sales)
"""

SUPPLIER_DIMENSION = f"""
SELECT row_number() OVER (ORDER BY {format_columns(SUPPLIER_ATTRIBUTES, "{} NULLS FIRST")}) AS supplier_id,
       *
FROM (SELECT DISTINCT {format_columns(SUPPLIER_ATTRIBUTES)} FROM flat_sales)
"""

DATE_DIMENSION = f"""
SELECT row_number() OVER (ORDER BY full_date) AS date_id, full_date,
       year(full_date)::INT AS year, month(full_date)::INT AS month, day(full_date)::INT AS day
FROM (SELECT DISTINCT {PARSED_SALE_DATE} AS full_date FROM flat_sales)
WHERE full_date IS NOT NULL
"""

FACTS_BY_SUPPLIER_NAME = f"""
SELECT {FACT_COLUMNS}
FROM flat_sales
LEFT JOIN ({STORE_DIMENSION}) USING ({format_columns(STORE_ATTRIBUTES)})
LEFT JOIN ({SUPPLIER_DIMENSION}) USING (supplier_name)
LEFT JOIN ({DATE_DIMENSION}) ON full_date = {PARSED_SALE_DATE}
"""

ONE_FACT_PER_SALE = f"""
SELECT {FACT_COLUMNS}
FROM flat_sales sale
JOIN ({STORE_DIMENSION}) store ON {STORE_JOIN_CONDITION}
JOIN ({SUPPLIER_DIMENSION}) supplier ON {SUPPLIER_JOIN_CONDITION}
LEFT JOIN ({DATE_DIMENSION}) ON full_date = {PARSED_SALE_DATE}
"""


def _build_repaired_dimension_sql(name: str, label: str) -> str:
    key = f"{name.removeprefix('dim_')}_id"
    canonical_date_id = (
        "if(full_date IS NULL, date_id, min(date_id) OVER (PARTITION BY full_date))"
    )
    return f"""(
        WITH firsts AS (
            SELECT *, count(*) OVER (PARTITION BY {key}) AS copies
            FROM {name} WHERE {key} IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {name}) = 1),
        moves AS (SELECT *, {canonical_date_id if name == "dim_date" else key} AS key_value FROM firsts),
        kept AS (
            SELECT key_value, min({label}::VARCHAR) AS label, sum(copies) - 1 AS merged
            FROM moves GROUP BY ALL),
        used AS (
            SELECT coalesce(moves.key_value, {key}, -1) AS key_value,
                   count(*) AS facts, sum(revenue) AS revenue
            FROM fact_sales LEFT JOIN moves USING ({key}) GROUP BY ALL)
        SELECT '{name}' AS table_name, key_value, label, merged IS NULL AS is_placeholder,
               coalesce(merged, 0)::BIGINT AS merged_rows, coalesce(facts, 0) AS fact_rows,
               coalesce(revenue, 0)::DOUBLE AS total_revenue
        FROM kept FULL JOIN used USING (key_value))
    """


REPAIRED_DIMENSIONS = " UNION ALL ".join(
    map(_build_repaired_dimension_sql, LABEL_COLUMNS, LABEL_COLUMNS.values())
)
