"""DuckDB reference SQL for the data that the publishing jobs read back from their targets."""

from tillroll.plans.ingest.sql import TYPED_ROWS
from tillroll.plans.reports import sql as reports
from tillroll.plans.star.sql import DATE_DIMENSION, FACTS_BY_SUPPLIER_NAME

_TOP_N_REPORTS = {
    "top_products": reports.TOP_PRODUCTS,
    "popular_products": reports.POPULAR_PRODUCTS,
    "product_ratings": reports.BEST_RATED_PRODUCTS,
    "top_reviews": reports.MOST_REVIEWED_PRODUCTS,
    "top_customers": reports.TOP_CUSTOMERS,
    "top_stores": reports.TOP_STORES,
    "top_suppliers": reports.TOP_SUPPLIERS,
}
_FULL_REPORTS = {
    "revenue_by_category": reports.REVENUE_BY_CATEGORY,
    "customers_by_country": reports.CUSTOMERS_BY_COUNTRY,
    "monthly_trends": reports.MONTHLY_TRENDS,
    "yearly_revenue": reports.YEARLY_REVENUE,
    "stores_by_location": reports.STORES_BY_LOCATION,
    "suppliers_by_country": reports.SUPPLIERS_BY_COUNTRY,
    "rating_sales_corr": reports.SALES_BY_RATING,
}

TABLE_LISTING = " UNION ALL ".join(
    f"""
    SELECT 'report_{name}' AS table_name, count(*) AS row_count,
           sum({revenue_expr}::DECIMAL(28, 2))::DOUBLE AS revenue_sum
    FROM ({query})
    """
    for revenue_expr, queries in (
        ("NULL", _TOP_N_REPORTS),
        ("total_revenue", _FULL_REPORTS),
    )
    for name, query in queries.items()
)

TOP_CUSTOMERS_BY_KEY = f"""
SELECT * EXCLUDE (place) FROM ({reports.RANKED_CUSTOMERS}) WHERE place <= 10
QUALIFY place = max(place) OVER (PARTITION BY customer_id)
"""

MERGED_NODES = f"""
SELECT 'MonthTrend' AS label, year::VARCHAR AS node_key, month::VARCHAR AS detail,
       total_revenue, sales_count
FROM ({reports.MONTHLY_TRENDS})
QUALIFY row_number() OVER (PARTITION BY year ORDER BY month DESC NULLS FIRST) = 1
UNION ALL
SELECT 'StoreLocation', store_country, store_city, total_revenue, total_sales
FROM ({reports.STORES_BY_LOCATION}) WHERE store_country IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY store_country ORDER BY total_revenue NULLS FIRST, store_city DESC NULLS FIRST) = 1
"""

CATEGORY_ENTRY = f"""
SELECT 'report:revenue_by_category' AS entry_key,
       (row_number() OVER (ORDER BY total_revenue DESC, product_category))::INT AS position, *
FROM ({reports.REVENUE_BY_CATEGORY})
"""

_COMPOSITE_KEY_REPORTS = ("monthly_trends", "stores_by_location")


def _build_audit_sql(target: str, report_name: str, query: str) -> str:
    """Build SQL counting a report's stored, null-key and overwritten rows; ``#n`` is column n."""
    null_key_condition = "false"
    key_expr = "row_number() OVER ()"
    if target == "wide_column" and report_name in _COMPOSITE_KEY_REPORTS:
        null_key_condition, key_expr = "#1 IS NULL OR #2 IS NULL", "(#1, #2)"
    elif target in ("wide_column", "graph"):
        null_key_condition, key_expr = "#1 IS NULL", "#1"
    return f"""
        SELECT '{target}' AS target, '{report_name}' AS report,
               count(DISTINCT identity) FILTER (NOT keyless) AS stored_rows,
               count(*) FILTER (keyless) AS null_key_rows,
               count(*) - stored_rows - null_key_rows AS overwritten_rows
        FROM (SELECT {null_key_condition} AS keyless, {key_expr} AS identity FROM ({query}))
    """


ROWS_PER_TARGET = " UNION ALL ".join(
    _build_audit_sql(target, name, query)
    for target in ("relational", "wide_column", "documents", "graph", "key_value")
    for name, query in (_TOP_N_REPORTS | _FULL_REPORTS).items()
)

TRENDS_PER_TARGET = f"""
WITH flat_sales AS MATERIALIZED (SELECT row_number() OVER () AS row_id, * FROM ({TYPED_ROWS})),
fact_sales AS ({FACTS_BY_SUPPLIER_NAME}),
dim_date AS ({DATE_DIMENSION}),
trends AS (SELECT * EXCLUDE (avg_revenue) FROM ({reports.MONTHLY_TRENDS}))
SELECT unnest(['relational', 'wide_column', 'documents', 'key_value']) AS target, * FROM trends
UNION ALL
SELECT 'graph', * FROM trends QUALIFY month = max(month) OVER (PARTITION BY year)
"""
