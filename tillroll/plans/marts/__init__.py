"""Data marts that supplement the fourteen reports: subtotals, trends, scores and full rankings."""

from tillroll.plans.marts.cube import sales_cube
from tillroll.plans.marts.customers import customer_cohort_retention, customer_value
from tillroll.plans.marts.margins import category_discounts, product_returns
from tillroll.plans.marts.periods import category_monthly_growth, store_rolling_revenue
from tillroll.plans.marts.rankings import (
    product_revenue_concentration,
    rating_units_correlation,
    seller_ranking,
    top_products_per_store,
)
from tillroll.plans.marts.stock import stock_expiry_risk

__all__ = [
    "category_discounts",
    "category_monthly_growth",
    "customer_cohort_retention",
    "customer_value",
    "product_returns",
    "product_revenue_concentration",
    "rating_units_correlation",
    "sales_cube",
    "seller_ranking",
    "stock_expiry_risk",
    "store_rolling_revenue",
    "top_products_per_store",
]
