"""Job entry points that run each report against a persisted star schema."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans.reports import catalogue
from tillroll.plans.star.stored import Star


def report_top_products(spark: SparkSession, source: str) -> DataFrame:
    """Return the top 10 products by units sold."""
    return catalogue.top_products.of(Star.at(spark, source))


def report_popular_products(spark: SparkSession, source: str) -> DataFrame:
    """Return the top 20 products by units sold."""
    return catalogue.popular_products.of(Star.at(spark, source))


def report_product_ratings(spark: SparkSession, source: str) -> DataFrame:
    """Return the 20 highest-rated products, with their review counts."""
    return catalogue.product_ratings.of(Star.at(spark, source))


def lowest_rated_products(spark: SparkSession, source: str) -> DataFrame:
    """Return the 20 lowest-rated products, with their review counts."""
    return catalogue.lowest_rated.of(Star.at(spark, source))


def report_top_reviews(spark: SparkSession, source: str) -> DataFrame:
    """Return the 20 most-reviewed products that have sales, with average rating and revenue."""
    return catalogue.top_reviews.of(Star.at(spark, source))


def report_revenue_by_category(spark: SparkSession, source: str) -> DataFrame:
    """Return revenue, units sold and distinct transaction count per product category."""
    return catalogue.revenue_by_category.of(Star.at(spark, source))


def report_top_customers(spark: SparkSession, source: str) -> DataFrame:
    """Return the top 10 customers by total spend, with order count and average order value."""
    return catalogue.top_customers.of(Star.at(spark, source))


def report_customers_by_country(spark: SparkSession, source: str) -> DataFrame:
    """Return purchasing customer count, revenue and average sale value per customer country."""
    return catalogue.customers_by_country.of(Star.at(spark, source))


def report_monthly_trends(spark: SparkSession, source: str) -> DataFrame:
    """Return sales count, revenue, average sale value and units sold per calendar month."""
    return catalogue.monthly_trends.of(Star.at(spark, source))


def report_yearly_revenue(spark: SparkSession, source: str) -> DataFrame:
    """Return sales count, revenue, average order value and units sold per year."""
    return catalogue.yearly_revenue.of(Star.at(spark, source))


def report_top_stores(spark: SparkSession, source: str) -> DataFrame:
    """Return the top 5 stores by revenue, with their average sale value."""
    return catalogue.top_stores.of(Star.at(spark, source))


def report_stores_by_location(spark: SparkSession, source: str) -> DataFrame:
    """Return store count, revenue and sales count per country and city."""
    return catalogue.stores_by_location.of(Star.at(spark, source))


def report_top_suppliers(spark: SparkSession, source: str) -> DataFrame:
    """Return the top 5 suppliers by revenue, with their average unit price."""
    return catalogue.top_suppliers.of(Star.at(spark, source))


def report_suppliers_by_country(spark: SparkSession, source: str) -> DataFrame:
    """Return supplier count, revenue and average unit price per supplier country."""
    return catalogue.suppliers_by_country.of(Star.at(spark, source))


def report_rating_sales_corr(spark: SparkSession, source: str) -> DataFrame:
    """Return sales count, revenue and units per 0.1 rating bucket, to show how they correlate."""
    return catalogue.rating_sales_corr.of(Star.at(spark, source))
