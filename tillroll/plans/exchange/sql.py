"""DuckDB reference queries for the export jobs."""

from tillroll.plans.exchange.graph_export import NAME_COLUMNS, RELATIONSHIPS

WIDE_FACTS = """
SELECT transaction_id, customer_id, product_id, revenue, quantity,
       customer_first_name, customer_last_name, customer_country, product_name, product_category,
       store_name, store_city, store_country, supplier_name, supplier_country,
       full_date, year, month
FROM fact_sales
LEFT JOIN (
    FROM dim_customer
    QUALIFY row_number() OVER (
        PARTITION BY customer_id
        ORDER BY customer_first_name, customer_last_name, customer_country) = 1
) USING (customer_id)
LEFT JOIN (
    FROM dim_product
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY product_name, product_category) = 1
) USING (product_id)
LEFT JOIN dim_store USING (store_id)
LEFT JOIN dim_supplier USING (supplier_id)
LEFT JOIN dim_date USING (date_id)
"""

ALL_FACTS = "SELECT * FROM fact_sales"

EXPORTED_SALES = "SELECT * EXCLUDE (row_id, source_file, loaded_at) FROM staged_sales"


def _build_relationship_sql(rel_type: str, start: str, end: str) -> str:
    table = "wh_sale"
    prefix = "sale_"
    agg_exprs = ("count(*)", "sum(sale_total_price)")
    if end == "store":
        table = "wh_store_link"
        prefix = ""
        agg_exprs = ("NULL", "NULL")
    return f"""
        SELECT '{rel_type}' AS rel_type, one.{start}_id AS from_id, other.{end}_id AS to_id,
               one.{NAME_COLUMNS[start]} AS from_name, other.{NAME_COLUMNS[end]} AS to_name,
               {agg_exprs[0]}::BIGINT AS sales_count, {agg_exprs[1]}::DOUBLE AS total_revenue
        FROM {table} pair
        JOIN wh_{start} one ON one.{start}_id = pair.{prefix}{start}_id
        JOIN wh_{end} other ON other.{end}_id = pair.{prefix}{end}_id
        GROUP BY from_id, to_id, from_name, to_name
    """


GRAPH_RELATIONSHIPS = " UNION ALL ".join(
    _build_relationship_sql(rel_type, *endpoints)
    for rel_type, endpoints in RELATIONSHIPS.items()
)
