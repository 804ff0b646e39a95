"""DuckDB reference SQL for the only deterministic model, derived from simple linear regressions."""

from tillroll.functions.sql import normalize_text

DEMAND_COEFFICIENTS = f"""
WITH used AS (
    SELECT {normalize_text("product_category")} AS category, ln(sale_quantity) AS units,
           ln(product_price::DOUBLE) AS price, product_rating::DOUBLE AS rating
    FROM flat_sales
    WHERE sale_quantity > 0 AND product_price > 0 AND product_rating IS NOT NULL
        AND category IS NOT NULL),
slopes AS (
    SELECT category,
           if(count(DISTINCT (price, rating)) >= 10 AND min(price) < max(price)
                  AND min(rating) < max(rating) AND 1 - regr_r2(price, rating) > 1e-12,
              1 - regr_r2(price, rating), NULL) AS apart,
           (regr_slope(units, price) - regr_slope(units, rating) * regr_slope(rating, price))
               / apart AS price_effect,
           (regr_slope(units, rating) - regr_slope(units, price) * regr_slope(price, rating))
               / apart AS rating_effect
    FROM used GROUP BY category)
SELECT category, count(*) AS row_count,
       avg(units - price_effect * price - rating_effect * rating) AS intercept,
       price_effect, rating_effect,
       1 - var_pop(units - price_effect * price - rating_effect * rating)
           / nullif(var_pop(units), 0) AS r_squared
FROM used JOIN slopes USING (category)
GROUP BY category, price_effect, rating_effect
"""
