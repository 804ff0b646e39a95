"""Revenue lost to returns and discounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, trunc, when

from tillroll.functions.measures import as_double, safe_divide, total
from tillroll.functions.parsing import parse_sale_date
from tillroll.functions.text import normalize_text
from tillroll.plans.star.stored import Star
from tillroll.sources.lake import Lake


def product_returns(spark: SparkSession, source: str) -> DataFrame:
    """Compute the unit return rate for each product with at least one return.

    A return is a fact with a negative quantity. The other reports net returns against sales.
    """
    units = col("quantity").cast("bigint")
    is_return = col("quantity") < 0
    return (
        Star.at(spark, source)
        .facts_with(having=["product_id", "quantity"])
        .groupBy("product_id")
        .agg(
            total(when(~is_return, units)).alias("sold_units"),
            total(when(is_return, -units)).alias("returned_units"),
            total(when(is_return, -col("revenue"))).cast("double").alias("refunded"),
        )
        .filter("returned_units > 0")
        .withColumn("return_rate", safe_divide("returned_units", "sold_units"))
    )


def category_discounts(spark: SparkSession, source: str) -> DataFrame:
    """Compute the discount rate relative to list price per product category and month.

    Includes only dated sales with a positive quantity, a positive list price and a non-negative
    amount paid. Categories are grouped ignoring case and leading or trailing spaces.
    """
    sales = (
        Lake(spark, source)
        .read("flat_sales")
        .filter("sale_quantity > 0 AND product_price > 0 AND sale_total_price >= 0")
        .select(
            normalize_text("product_category").alias("category"),
            trunc(parse_sale_date(), "month").alias("month_start"),
            (col("product_price") * col("sale_quantity")).alias("list_value"),
            col("sale_total_price").alias("paid"),
        )
        .dropna(subset=["month_start"])
    )
    monthly_totals = sales.groupBy("category", "month_start").agg(
        count("*").alias("sales_count"),
        count_if(col("paid") < col("list_value")).alias("discounted_sales"),
        F.sum("list_value").alias("list_value"),
        F.sum("paid").alias("paid"),
    )
    discount_rate = safe_divide(col("list_value") - col("paid"), "list_value")
    return monthly_totals.withColumn("discount_rate", discount_rate).withColumns(
        {name: as_double(name) for name in ("list_value", "paid")}
    )
