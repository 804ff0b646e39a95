"""DuckDB reference queries that compute exact results for the approximate jobs."""

from tillroll.functions.sql import DATED_FACTS

CUSTOMERS_BY_PERIOD = f"""
SELECT store_country, year(full_date)::INT AS year, month(full_date)::INT AS month,
       count(*) AS fact_count, count(DISTINCT customer_id) AS customers
FROM {DATED_FACTS} JOIN dim_store USING (store_id)
WHERE customer_id IS NOT NULL
GROUP BY store_country, year(full_date), ROLLUP (month(full_date))
"""

SORTED_REVENUES = """
SELECT store_country, list(revenue ORDER BY revenue) AS revenues
FROM fact_sales JOIN dim_store USING (store_id)
WHERE revenue IS NOT NULL GROUP BY ALL
"""

HOT_KEYS = """
SELECT key_column, key_value, count(*) AS count_estimate
FROM fact_sales
UNPIVOT (key_value FOR key_column IN (customer_id, product_id, store_id, supplier_id))
GROUP BY ALL HAVING count(*) * 100 >= (SELECT count(*) FROM fact_sales)
"""
