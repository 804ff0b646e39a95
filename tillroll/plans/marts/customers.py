"""Customer value (RFM) and cohort retention marts."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    lit,
    months_between,
    trunc,
    unix_date,
    when,
)

from tillroll.functions.measures import as_double, safe_divide, total
from tillroll.operators.ordered import rank_distinct_values
from tillroll.plans.star.stored import Star
from tillroll.workspace import materialise_with_metrics

NUM_SCORE_BUCKETS = 5

# The SQL expression each score is based on; higher values are better.
_RFM_METRICS = {
    "recency_score": "-recency_days",
    "frequency_score": "fact_count",
    "spend_score": "total_spent",
}


def compute_customer_rfm(star: Star) -> DataFrame:
    """Compute each customer's recency, frequency, and total and average spend from dated facts.

    Recency is measured in days, relative to the latest dated fact across all customers.
    """
    customers = (
        star.facts_with(star.day(), having=["customer_id"])
        .groupBy("customer_id")
        .agg(
            unix_date(F.max("full_date")).alias("last_day"),
            count("*").alias("fact_count"),
            total("revenue").alias("total_spent"),
            safe_divide(F.sum("revenue"), count("revenue")).alias("avg_order_value"),
        )
    )
    totals, metrics = materialise_with_metrics(customers, today=F.max("last_day"))
    recency = (lit(metrics["today"] or 0) - col("last_day")).alias("recency_days")
    return totals.select(
        "customer_id", recency, "fact_count", "total_spent", "avg_order_value"
    )


def customer_value(spark: SparkSession, source: str) -> DataFrame:
    """Return each customer's spend with recency, frequency and monetary scores from 1 to 5.

    A score is the customer's quintile, based on how many customers rank strictly lower. The exact
    lower bound of each quintile is collected (at most fifteen values) and used to score all rows.
    """
    customers = compute_customer_rfm(Star.at(spark, source))
    metrics = customers.selectExpr(
        *(
            f"cast({expr} AS decimal(38,2)) AS {name}"
            for name, expr in _RFM_METRICS.items()
        )
    ).unpivot([], list(_RFM_METRICS), "name", "merit")
    bucket = F.expr(f"1 + ({NUM_SCORE_BUCKETS} * ahead) div group_rows AS step")
    ranks = rank_distinct_values(metrics, ["name"], "merit")
    thresholds = (
        ranks.groupBy("name", bucket).agg(F.min("merit").alias("merit")).collect()
    )

    def build_score(name: str) -> Column:
        metric = F.expr(_RFM_METRICS[name])
        scores = (
            when(metric >= row.merit, row.step)
            for row in thresholds
            if row.name == name
        )
        return array_max(array(lit(1), *scores)).alias(name)

    scored = customers.select("*", *map(build_score, _RFM_METRICS))
    return scored.withColumn("total_spent", as_double("total_spent"))


def customer_cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    """Compute monthly retention and revenue for cohorts defined by first purchase month.

    Both windows run over one row per month, so partition size is bounded by the date range.
    """
    star = Star.at(spark, source)
    active_months = (
        star.facts_with(star.day(), having=["customer_id"])
        .groupBy("customer_id", trunc("full_date", "month").alias("month"))
        .agg(total("revenue").alias("revenue"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    months_since = (
        months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    cohort_activity = active_months.groupBy("cohort_month", months_since).agg(
        count("*").alias("active_customers"), F.sum("revenue").alias("total_revenue")
    )
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohort_activity.withColumn("cohort_size", cohort_size).select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        safe_divide("active_customers", "cohort_size").alias("retention"),
        as_double("total_revenue"),
    )
