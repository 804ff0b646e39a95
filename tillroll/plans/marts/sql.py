"""DuckDB SQL versions of the marts, using standard window functions over full tables."""

from tillroll.functions.sql import (
    DATED_FACTS,
    PARSED_SALE_DATE,
    cast_to_declared_type,
    normalize_text,
)
from tillroll.plans.reports.sql import MEAN_RATING, MEAN_REVENUE

_PRODUCTS = """
(SELECT product_id, min(product_name) AS product_name, min(product_category) AS product_category
 FROM dim_product GROUP BY product_id)
"""

SALES_CUBE = f"""
SELECT grouping(year, product_category, store_country)::INT AS rolled_up,
       year, product_category, store_country, count(*) AS fact_count,
       count(DISTINCT customer_id) AS customer_count, sum(revenue)::DOUBLE AS total_revenue,
       sum(quantity)::BIGINT AS total_quantity
FROM fact_sales
LEFT JOIN dim_date USING (date_id)
LEFT JOIN {_PRODUCTS} USING (product_id)
LEFT JOIN dim_store USING (store_id)
GROUP BY CUBE (year, product_category, store_country) HAVING count(*) > 0
"""

STORE_BEST_SELLERS = f"""
SELECT store_id,
       (row_number() OVER (PARTITION BY store_id ORDER BY total_quantity DESC, product_id))::INT
           AS position,
       store_name, product_id, product_name, total_quantity, total_revenue
FROM (
    SELECT store_id, store_name, product_id, product_name,
           coalesce(sum(quantity), 0)::BIGINT AS total_quantity,
           coalesce(sum(revenue), 0)::DOUBLE AS total_revenue
    FROM fact_sales JOIN dim_store USING (store_id) JOIN {_PRODUCTS} USING (product_id)
    GROUP BY ALL)
QUALIFY position <= 10
"""

CATEGORY_GROWTH = f"""
WITH months AS (
    SELECT product_category, date_trunc('month', full_date)::DATE AS month_start,
           coalesce(sum(revenue), 0) AS revenue
    FROM {DATED_FACTS} LEFT JOIN {_PRODUCTS} USING (product_id)
    GROUP BY ALL)
SELECT this.product_category, this.month_start, this.revenue::DOUBLE AS total_revenue,
       (sum(this.revenue) OVER (
           PARTITION BY this.product_category, year(this.month_start)
           ORDER BY this.month_start))::DOUBLE AS year_to_date,
       this.revenue::DOUBLE / nullif(month_ago.revenue, 0)::DOUBLE AS month_ratio,
       this.revenue::DOUBLE / nullif(year_ago.revenue, 0)::DOUBLE AS year_ratio
FROM months this
LEFT JOIN months month_ago
    ON month_ago.product_category IS NOT DISTINCT FROM this.product_category
    AND month_ago.month_start = this.month_start - INTERVAL 1 MONTH
LEFT JOIN months year_ago
    ON year_ago.product_category IS NOT DISTINCT FROM this.product_category
    AND year_ago.month_start = this.month_start - INTERVAL 12 MONTH
"""

ROLLING_REVENUE = f"""
SELECT *, (sum(day_revenue) OVER (days RANGE INTERVAL 6 DAYS PRECEDING))::DECIMAL(20, 2)
           AS revenue_7d,
       (sum(day_revenue) OVER (days RANGE INTERVAL 27 DAYS PRECEDING))::DECIMAL(20, 2)
           AS revenue_28d,
       (count(*) OVER (days RANGE INTERVAL 27 DAYS PRECEDING))::INT AS selling_days_28d
FROM (
    SELECT store_id, full_date, coalesce(sum(revenue), 0)::DECIMAL(20, 2) AS day_revenue
    FROM {DATED_FACTS} WHERE store_id IS NOT NULL GROUP BY ALL)
WINDOW days AS (PARTITION BY store_id ORDER BY full_date)
"""

CUSTOMER_SCORES = f"""
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT
           AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY fact_count) - 1) // count(*) OVER ())::INT
           AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY total_spent) - 1) // count(*) OVER ())::INT AS spend_score
FROM (
    SELECT customer_id, (max(max(full_date)) OVER () - max(full_date))::INT AS recency_days,
           count(*) AS fact_count, coalesce(sum(revenue), 0)::DOUBLE AS total_spent,
           {MEAN_REVENUE} AS avg_order_value
    FROM {DATED_FACTS} WHERE customer_id IS NOT NULL GROUP BY customer_id)
"""

COHORT_RETENTION = f"""
WITH cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM (SELECT customer_id, date_trunc('month', min(full_date))::DATE AS cohort_month
          FROM {DATED_FACTS} WHERE customer_id IS NOT NULL GROUP BY customer_id))
SELECT cohort_month, date_diff('month', cohort_month, full_date)::INT AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers,
       count(DISTINCT customer_id) / cohort_size AS retention,
       coalesce(sum(revenue), 0)::DOUBLE AS total_revenue
FROM {DATED_FACTS} JOIN cohorts USING (customer_id)
GROUP BY cohort_month, months_since, cohort_size
"""

REVENUE_CONCENTRATION = """
SELECT product_id, revenue::DOUBLE AS total_revenue, row_number() OVER ranking AS position,
       (sum(revenue) OVER ranking)::DOUBLE AS running_revenue,
       running_revenue / nullif(sum(revenue) OVER (), 0)::DOUBLE AS running_share
FROM (SELECT product_id, coalesce(sum(revenue), 0) AS revenue
      FROM fact_sales WHERE product_id IS NOT NULL GROUP BY ALL)
WINDOW ranking AS (ORDER BY revenue DESC, product_id)
"""

SELLER_RANKING = """
SELECT *, rank() OVER (PARTITION BY seller_country ORDER BY total_revenue DESC) AS country_rank
FROM (
    SELECT sale_seller_id AS seller_id, first(seller_country ORDER BY row_id) AS seller_country,
           count(*) AS sales_count, count(DISTINCT sale_customer_id) AS customer_count,
           count(DISTINCT sale_product_id) AS product_count,
           coalesce(sum(sale_total_price), 0)::DOUBLE AS total_revenue
    FROM flat_sales WHERE sale_seller_id IS NOT NULL GROUP BY ALL)
"""

RATING_CORRELATIONS = f"""
SELECT count(*) AS product_count,
       nullif(corr(rating, units), 'NaN') AS units_correlation,
       nullif(corr(rating, revenue), 'NaN') AS revenue_correlation,
       nullif(corr(rating_rank, units_rank), 'NaN') AS rank_correlation
FROM (
    SELECT *,
           rank() OVER (ORDER BY rating) + (count(*) OVER (PARTITION BY rating) - 1) / 2
               AS rating_rank,
           rank() OVER (ORDER BY units) + (count(*) OVER (PARTITION BY units) - 1) / 2
               AS units_rank
    FROM (SELECT {MEAN_RATING} AS rating, coalesce(sum(quantity), 0) AS units,
                 coalesce(sum(revenue), 0) AS revenue
          FROM fact_sales WHERE product_id IS NOT NULL GROUP BY product_id)
    WHERE rating IS NOT NULL)
"""

RETURNED_PRODUCTS = """
SELECT product_id, coalesce(sum(quantity) FILTER (quantity > 0), 0)::BIGINT AS sold_units,
       -(sum(quantity) FILTER (quantity < 0))::BIGINT AS returned_units,
       coalesce(-sum(revenue) FILTER (quantity < 0), 0)::DOUBLE AS refunded,
       returned_units / nullif(sold_units, 0) AS return_rate
FROM fact_sales WHERE product_id IS NOT NULL
GROUP BY product_id HAVING min(quantity) < 0
"""

MONTHLY_DISCOUNTS = f"""
SELECT {normalize_text("product_category")} AS category,
       date_trunc('month', {PARSED_SALE_DATE})::DATE AS month_start, count(*) AS sales_count,
       count(*) FILTER (sale_total_price < listed) AS discounted_sales,
       sum(listed)::DOUBLE AS list_value, sum(sale_total_price)::DOUBLE AS paid,
       sum(listed - sale_total_price)::DOUBLE / list_value AS discount_rate
FROM (SELECT *, product_price::DECIMAL(28, 2) * sale_quantity AS listed FROM flat_sales)
WHERE sale_quantity > 0 AND product_price > 0 AND sale_total_price >= 0 AND {PARSED_SALE_DATE} IS NOT NULL
GROUP BY category, month_start
"""

EXPIRING_STOCK = f"""
WITH dated AS (SELECT *, (max(loaded_at) OVER ())::DATE AS today FROM flat_sales),
latest AS (
    SELECT sale_product_id AS product_id, product_quantity AS stock_units, product_price,
           coalesce(sum(sale_quantity) FILTER ({PARSED_SALE_DATE} BETWEEN today - 89 AND today)
                    OVER (PARTITION BY sale_product_id), 0)::BIGINT AS recent_units,
           ({cast_to_declared_type("product_expiry_date")} - today)::INT AS days_left
    FROM dated WHERE sale_product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY loaded_at DESC, row_id DESC) = 1)
SELECT product_id, stock_units, recent_units, days_left,
       stock_units - greatest(recent_units, 0) * greatest(days_left, 0) // 90 AS units_at_risk,
       (units_at_risk * product_price)::DOUBLE AS value_at_risk
FROM latest WHERE days_left IS NOT NULL AND units_at_risk > 0
"""
