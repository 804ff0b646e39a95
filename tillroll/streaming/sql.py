"""DuckDB batch queries that reproduce the final output of each streaming job."""

from tillroll.functions.sql import PARSED_SALE_DATE, format_columns, parse_as
from tillroll.plans.ingest.sql import CSV_RECORDS_CTE
from tillroll.plans.reports.sql import SALES_METRICS
from tillroll.plans.star.sql import STORE_JOIN_CONDITION, SUPPLIER_JOIN_CONDITION
from tillroll.schema import SALE_COLUMNS

INGESTED_FILES = f"""
WITH {CSV_RECORDS_CTE}
SELECT file_name, count(*) FILTER (len(fields) = 50) AS loaded_rows,
       count(*) FILTER (len(fields) <> 50) AS quarantined_rows,
       coalesce(sum({parse_as("fields[25]", "decimal(10,2)")}) FILTER (len(fields) = 50), 0)::DOUBLE
           AS total_revenue
FROM records GROUP BY file_name
"""

# Omit row_id because deduplication keeps an arbitrary copy of each sale.
DISTINCT_SALES = f"""
SELECT id, sale_date, sale_customer_id, sale_seller_id, sale_product_id, sale_quantity,
       sale_total_price
FROM (SELECT DISTINCT {format_columns(SALE_COLUMNS)} FROM flat_sales)
"""

ENRICHED_SALES = f"""
SELECT row_id, store_id, supplier_id,
       EXISTS (FROM dim_customer WHERE customer_id = sale_customer_id) AS customer_known,
       EXISTS (FROM dim_product WHERE product_id = sale_product_id) AS product_known,
       {PARSED_SALE_DATE} AS sale_day, sale_total_price AS revenue,
       store_id IS NULL OR supplier_id IS NULL AS parked
FROM flat_sales sale
LEFT JOIN dim_store store ON {STORE_JOIN_CONDITION}
LEFT JOIN dim_supplier supplier ON {SUPPLIER_JOIN_CONDITION}
"""

MONTHLY_TRENDS = f"""
SELECT year(sold)::INT AS year, month(sold)::INT AS month, {SALES_METRICS}
FROM (SELECT {PARSED_SALE_DATE} AS sold, id AS transaction_id, sale_total_price AS revenue,
             sale_quantity AS quantity
      FROM flat_sales)
WHERE sold IS NOT NULL GROUP BY ALL
"""

TOP_PRODUCTS = """
SELECT (row_number() OVER (ORDER BY total_quantity DESC, product_id))::INT AS position, *
FROM (
    SELECT sale_product_id AS product_id,
           last(product_name ORDER BY loaded_at, row_id) AS product_name,
           coalesce(sum(sale_quantity), 0)::BIGINT AS total_quantity,
           coalesce(sum(sale_total_price), 0)::DOUBLE AS total_revenue
    FROM flat_sales WHERE sale_product_id IS NOT NULL GROUP BY ALL)
QUALIFY position <= 10
"""

CUSTOMER_TOTALS = f"""
SELECT sale_customer_id AS customer_id,
       last(customer_email ORDER BY loaded_at, row_id) AS customer_email,
       last(customer_country ORDER BY loaded_at, row_id) AS customer_country,
       count(*) AS sales_count, coalesce(sum(sale_total_price), 0)::DOUBLE AS total_spent,
       min({PARSED_SALE_DATE}) AS first_sale, max({PARSED_SALE_DATE}) AS last_sale
FROM flat_sales WHERE sale_customer_id IS NOT NULL GROUP BY ALL
"""

FEED_HEALTH = f"""
SELECT loaded_at::DATE - days_open AS window_start, count(*) AS row_count,
       count(*) FILTER ({PARSED_SALE_DATE} IS NULL) AS bad_date_rows,
       count(*) FILTER (
           sale_customer_id IS NULL OR sale_seller_id IS NULL OR sale_product_id IS NULL)
           AS missing_id_rows,
       count(*) FILTER (loaded_at::DATE - {PARSED_SALE_DATE} > 30) AS late_rows
FROM (SELECT *, unnest([0, 1, 2, 3, 4, 5, 6]) AS days_open FROM flat_sales)
GROUP BY ALL
"""
