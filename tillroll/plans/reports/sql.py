"""The reports in DuckDB's SQL, written the plain way: join first, then group.

DuckDB sorts nulls last in both directions, as the reports do.
"""

MEAN_REVENUE = "sum(revenue)::DOUBLE / count(revenue)"
SALES_METRICS = f"""
count(transaction_id) AS sales_count, sum(revenue)::DOUBLE AS total_revenue,
{MEAN_REVENUE} AS avg_revenue, sum(quantity)::BIGINT AS total_quantity
"""

_RATING = "if(isfinite(review_rating), review_rating, NULL)::VARCHAR::DECIMAL(18, 6)"
_RATING_SUM_MILLIONTHS = f"sum(({_RATING} * 1000000)::BIGINT)"
MEAN_RATING = f"""
(sign({_RATING_SUM_MILLIONTHS})
 * ((abs({_RATING_SUM_MILLIONTHS}) + 5000 * count({_RATING})) // (10000 * count({_RATING}))) / 100)
"""

_PRODUCT_COLUMNS = "product_id, product_name, product_category"
_MEAN_UNIT_PRICE = "avg(revenue::DOUBLE / nullif(quantity, 0))"

TOP_PRODUCTS = f"""
SELECT {_PRODUCT_COLUMNS}, sum(quantity)::BIGINT AS total_quantity, sum(revenue)::DOUBLE AS total_revenue
FROM fact_sales JOIN dim_product USING (product_id)
GROUP BY ALL ORDER BY total_quantity DESC, {_PRODUCT_COLUMNS} LIMIT 10
"""

POPULAR_PRODUCTS = f"""
SELECT {_PRODUCT_COLUMNS}, sum(quantity)::BIGINT AS total_sold, sum(revenue)::DOUBLE AS total_revenue
FROM fact_sales JOIN dim_product USING (product_id)
GROUP BY ALL ORDER BY total_sold DESC, {_PRODUCT_COLUMNS} LIMIT 20
"""

_RATED_PRODUCTS = f"""
SELECT {_PRODUCT_COLUMNS}, {MEAN_RATING} AS avg_rating, max(product_reviews) AS max_reviews
FROM fact_sales JOIN dim_product USING (product_id)
WHERE isfinite(review_rating)
GROUP BY ALL
"""
BEST_RATED_PRODUCTS = (
    f"{_RATED_PRODUCTS} ORDER BY avg_rating DESC, {_PRODUCT_COLUMNS} LIMIT 20"
)
WORST_RATED_PRODUCTS = (
    f"{_RATED_PRODUCTS} ORDER BY avg_rating, {_PRODUCT_COLUMNS} LIMIT 20"
)

MOST_REVIEWED_PRODUCTS = f"""
SELECT {_PRODUCT_COLUMNS}, max(product_reviews) AS reviews_count, {MEAN_RATING} AS avg_rating,
       sum(revenue)::DOUBLE AS total_revenue
FROM fact_sales JOIN dim_product USING (product_id)
WHERE product_reviews IS NOT NULL
GROUP BY ALL ORDER BY reviews_count DESC, {_PRODUCT_COLUMNS} LIMIT 20
"""

REVENUE_BY_CATEGORY = """
SELECT product_category, sum(revenue)::DOUBLE AS total_revenue,
       sum(quantity)::BIGINT AS total_quantity, count(DISTINCT transaction_id) AS sales_count
FROM fact_sales JOIN dim_product USING (product_id)
GROUP BY ALL
"""

RANKED_CUSTOMERS = f"""
SELECT customer_id, customer_first_name || ' ' || customer_last_name AS customer_name,
       customer_country, sum(revenue)::DOUBLE AS total_spent,
       count(transaction_id) AS orders_count, {MEAN_REVENUE} AS avg_order_value,
       row_number() OVER (
           ORDER BY sum(revenue) DESC, customer_id, customer_first_name, customer_last_name,
                    customer_country) AS place
FROM fact_sales JOIN dim_customer USING (customer_id)
GROUP BY customer_id, customer_first_name, customer_last_name, customer_country
"""
TOP_CUSTOMERS = f"SELECT * EXCLUDE (place) FROM ({RANKED_CUSTOMERS}) WHERE place <= 10"

CUSTOMERS_BY_COUNTRY = f"""
SELECT customer_country, count(DISTINCT customer_id) AS customers_count,
       sum(revenue)::DOUBLE AS total_revenue, {MEAN_REVENUE} AS avg_revenue_per_customer
FROM fact_sales JOIN dim_customer USING (customer_id)
GROUP BY ALL
"""

MONTHLY_TRENDS = f"""
SELECT year, month, {SALES_METRICS}
FROM fact_sales JOIN dim_date USING (date_id) WHERE year IS NOT NULL
GROUP BY ALL
"""

YEARLY_REVENUE = f"""
SELECT year, count(transaction_id) AS total_sales, sum(revenue)::DOUBLE AS total_revenue,
       {MEAN_REVENUE} AS avg_order_value, sum(quantity)::BIGINT AS total_quantity
FROM fact_sales JOIN dim_date USING (date_id) WHERE year IS NOT NULL
GROUP BY ALL
"""

TOP_STORES = f"""
SELECT store_id, store_name, store_city, store_country, sum(revenue)::DOUBLE AS total_revenue,
       count(transaction_id) AS sales_count, {MEAN_REVENUE} AS avg_revenue
FROM fact_sales JOIN dim_store USING (store_id)
GROUP BY ALL ORDER BY total_revenue DESC, store_id LIMIT 5
"""

STORES_BY_LOCATION = """
SELECT store_country, store_city, count(DISTINCT store_id) AS store_count,
       sum(revenue)::DOUBLE AS total_revenue, count(transaction_id) AS total_sales
FROM fact_sales JOIN dim_store USING (store_id)
GROUP BY ALL
"""

TOP_SUPPLIERS = f"""
SELECT supplier_id, supplier_name, supplier_country, supplier_city,
       sum(revenue)::DOUBLE AS total_revenue, count(DISTINCT transaction_id) AS total_sales,
       {_MEAN_UNIT_PRICE} AS avg_product_price
FROM fact_sales JOIN dim_supplier USING (supplier_id)
GROUP BY ALL ORDER BY total_revenue DESC, supplier_id LIMIT 5
"""

SUPPLIERS_BY_COUNTRY = f"""
SELECT supplier_country, count(DISTINCT supplier_id) AS supplier_count,
       sum(revenue)::DOUBLE AS total_revenue, {_MEAN_UNIT_PRICE} AS avg_price
FROM fact_sales JOIN dim_supplier USING (supplier_id)
GROUP BY ALL
"""

SALES_BY_RATING = f"""
SELECT round({_RATING}, 1)::DOUBLE AS rating_group, {SALES_METRICS}
FROM fact_sales WHERE isfinite(review_rating)
GROUP BY ALL
"""
