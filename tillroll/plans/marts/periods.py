"""Period-over-period growth and rolling revenue marts.

Every window here runs over one row per day or month, so partition size is bounded by the date
range rather than by sales volume.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, trunc, unix_date, year

from tillroll.functions.measures import as_double, safe_divide, total
from tillroll.plans.star.stored import Star


def category_monthly_growth(spark: SparkSession, source: str) -> DataFrame:
    """Compute monthly revenue per category with month-over-month and year-over-year ratios."""
    star = Star.at(spark, source)
    monthly = (
        star.facts_with(star.day(), star.category())
        .groupBy("product_category", trunc("full_date", "month").alias("month_start"))
        .agg(total("revenue").alias("total_revenue"))
    )
    month_number = expr("year(month_start) * 12 + month(month_start)")
    category_window = Window.partitionBy("product_category").orderBy(month_number)
    ytd_window = Window.partitionBy("product_category", year("month_start")).orderBy(
        "month_start"
    )

    def build_ratio(months_ago: int) -> Column:
        prior = F.max("total_revenue").over(
            category_window.rangeBetween(-months_ago, -months_ago)
        )
        return safe_divide("total_revenue", prior)

    growth = monthly.withColumns(
        {"month_ratio": build_ratio(1), "year_ratio": build_ratio(12)}
    )
    return growth.select(
        "product_category",
        "month_start",
        as_double("total_revenue"),
        F.sum("total_revenue").over(ytd_window).cast("double").alias("year_to_date"),
        "month_ratio",
        "year_ratio",
    )


def store_rolling_revenue(spark: SparkSession, source: str) -> DataFrame:
    """Compute daily revenue per store with rolling totals over 7 and 28 calendar days."""
    star = Star.at(spark, source)
    daily = (
        star.facts_with(star.day(), having=["store_id"])
        .groupBy("store_id", "full_date")
        .agg(total("revenue").alias("day_revenue"))
    )
    store_window = Window.partitionBy("store_id").orderBy("day_number")
    window_7d = store_window.rangeBetween(-6, 0)
    window_28d = store_window.rangeBetween(-27, 0)
    return daily.withColumn("day_number", unix_date("full_date")).select(
        *daily.columns,
        F.sum("day_revenue").over(window_7d).cast("decimal(20,2)").alias("revenue_7d"),
        F.sum("day_revenue")
        .over(window_28d)
        .cast("decimal(20,2)")
        .alias("revenue_28d"),
        count("*").over(window_28d).cast("int").alias("selling_days_28d"),
    )
