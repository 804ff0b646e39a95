"""Business rule validation and late-arriving data metrics for parsed sales."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    expr,
    inline,
    lit,
    struct,
    to_date,
    trunc,
    when,
)

from tillroll.functions.measures import total
from tillroll.functions.parsing import declared, parse_sale_date
from tillroll.sources.lake import Lake

# Conditions that flag an invalid sale. Each evaluates to null if any of its inputs is null.
VIOLATION_CONDITIONS = {
    "sold_before_release": "sale_date < product_release_date",
    "sold_after_expiry": "sale_date > product_expiry_date",
    "expires_before_release": "product_expiry_date < product_release_date",
    "sold_after_loading": "sale_date > date(loaded_at)",
    "rating_off_the_scale": "product_rating NOT BETWEEN 1 AND 5",
    "impossible_age": "customer_age NOT BETWEEN 0 AND 120",
    "nothing_sold": "sale_quantity = 0",
    "amount_and_units_disagree": "sale_total_price * sale_quantity < 0",
    "paid_above_list_price": "abs(sale_total_price) > abs(product_price * sale_quantity)",
}

_DATE_COLUMNS = ("sale_date", "product_release_date", "product_expiry_date")


def count_rule_violations(
    sales: DataFrame, violation_conditions: Mapping[str, str]
) -> DataFrame:
    """Return the checked row count, failing row count and failing revenue for each rule."""

    def build_rule_metrics(name: str, is_violation: Column) -> Column:
        return struct(
            lit(name).alias("rule"),
            count(is_violation).alias("checked_rows"),
            count_if(is_violation).alias("failing_rows"),
            total(when(is_violation, col("sale_total_price")))
            .cast("double")
            .alias("failing_revenue"),
        )

    rule_metrics = (
        build_rule_metrics(name, expr(condition))
        for name, condition in violation_conditions.items()
    )
    return sales.agg(array(*rule_metrics).alias("findings")).select(inline("findings"))


def sale_rule_check(spark: SparkSession, source: str) -> DataFrame:
    """Count the sales that violate each business rule, such as selling an expired product."""
    flat_sales = Lake(spark, source).read("flat_sales")
    return count_rule_violations(
        flat_sales.withColumns({name: declared(name) for name in _DATE_COLUMNS}),
        VIOLATION_CONDITIONS,
    )


def load_lateness(spark: SparkSession, source: str) -> DataFrame:
    """Compute the median, 99th percentile and maximum ingestion delay in days per load month.

    This shows how long late-arriving sales keep changing a monthly report. Percentiles are exact
    and computed from one row per month and delay, so the date range bounds the window size.
    """
    delay_counts = (
        Lake(spark, source)
        .read("flat_sales")
        .groupBy(
            trunc("loaded_at", "month").alias("load_month"),
            datediff(to_date("loaded_at"), parse_sale_date()).alias("days"),
        )
        .count()
        .dropna()
    )
    month_window = Window.partitionBy("load_month")
    cumulative_counts = delay_counts.withColumns(
        {
            "within": F.sum("count").over(month_window.orderBy("days")),
            "rows": F.sum("count").over(month_window),
        }
    )
    return cumulative_counts.groupBy("load_month").agg(
        F.sum("count").alias("dated_rows"),
        expr("min(days) FILTER (WHERE 2 * within >= rows) AS median_days"),
        expr("min(days) FILTER (WHERE 100 * within >= 99 * rows) AS p99_days"),
        F.max("days").alias("max_days"),
    )
