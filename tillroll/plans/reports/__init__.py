"""The fourteen reports on products, customers, time, stores, suppliers and ratings."""

from tillroll.plans.reports.jobs import (
    lowest_rated_products,
    report_customers_by_country,
    report_monthly_trends,
    report_popular_products,
    report_product_ratings,
    report_rating_sales_corr,
    report_revenue_by_category,
    report_stores_by_location,
    report_suppliers_by_country,
    report_top_customers,
    report_top_products,
    report_top_reviews,
    report_top_stores,
    report_top_suppliers,
    report_yearly_revenue,
)

__all__ = [
    "lowest_rated_products",
    "report_customers_by_country",
    "report_monthly_trends",
    "report_popular_products",
    "report_product_ratings",
    "report_rating_sales_corr",
    "report_revenue_by_category",
    "report_stores_by_location",
    "report_suppliers_by_country",
    "report_top_customers",
    "report_top_products",
    "report_top_reviews",
    "report_top_stores",
    "report_top_suppliers",
    "report_yearly_revenue",
]
