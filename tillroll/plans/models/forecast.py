"""Daily revenue forecasts per store country.

A forecast is the product of four factors: the overall revenue level in the last four weeks, the
seasonal change from those weeks to the next four in prior years, the day-of-week weight, and the
country's revenue share over the last year. All but the share are pooled across countries, because
daily revenue for a small country is mostly noise.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, pmod, unix_date, when

from tillroll.functions.measures import total
from tillroll.plans.star.stored import Star
from tillroll.sources.lake import Lake
from tillroll.workspace import materialise_with_metrics

HORIZON_DAYS = 28
# Exactly 52 weeks, so that weekdays align from year to year.
SEASONAL_PERIOD_DAYS = 364


def forecast(history: DataFrame, num_days: int) -> DataFrame:
    """Predict each country's ``forecast_revenue`` for ``day`` values 1 to ``HORIZON_DAYS``.

    ``history`` has ``store_country``, ``day`` and ``revenue`` for the ``num_days`` days ending on
    day 0. ``mean_revenue`` is the daily mean over that period, used as a baseline.
    """
    days_ago = -col("day")
    clipped_revenue = greatest(col("revenue").cast("double"), lit(0.0))

    def sum_revenue(condition: Column) -> Column:
        return total(when(condition, clipped_revenue))

    full_weeks = num_days // 7
    full_years = max(num_days - HORIZON_DAYS, 0) // SEASONAL_PERIOD_DAYS
    in_prior_years = days_ago.between(
        SEASONAL_PERIOD_DAYS - HORIZON_DAYS,
        full_years * SEASONAL_PERIOD_DAYS + HORIZON_DAYS - 1,
    )
    recent_total, last_year_total, prior_base, prior_horizon, *weekday_totals = (
        history.agg(
            sum_revenue(days_ago < HORIZON_DAYS),
            sum_revenue(days_ago < SEASONAL_PERIOD_DAYS),
            sum_revenue(
                in_prior_years & (days_ago % SEASONAL_PERIOD_DAYS < HORIZON_DAYS)
            ),
            sum_revenue(
                in_prior_years
                & (
                    days_ago % SEASONAL_PERIOD_DAYS
                    >= SEASONAL_PERIOD_DAYS - HORIZON_DAYS
                )
            ),
            *(
                sum_revenue((days_ago < 7 * full_weeks) & (pmod("day", 7) == weekday))
                for weekday in range(7)
            ),
        ).first()
    )

    level = (
        recent_total
        / min(max(num_days, 1), HORIZON_DAYS)
        * (prior_horizon / prior_base if prior_base else 1.0)
    )
    weights = (
        [7 * amount / sum(weekday_totals) for amount in weekday_totals]
        if any(weekday_totals)
        else [1.0] * 7
    )
    country_stats = history.groupBy("store_country").agg(
        (sum_revenue(days_ago < SEASONAL_PERIOD_DAYS) / (last_year_total or 1.0)).alias(
            "share"
        ),
        (F.sum("revenue").cast("double") / max(num_days, 1)).alias("mean_revenue"),
    )
    return country_stats.selectExpr(
        "*", f"explode(sequence(1, {HORIZON_DAYS})) AS day"
    ).select(
        "store_country",
        "day",
        (col("share") * level * lit(weights)[col("day") % 7]).alias("forecast_revenue"),
        "mean_revenue",
    )


def country_revenue_forecast(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Backtest the daily revenue forecast per store country on the latest four weeks.

    Writes forecasts and actuals to ``revenue_forecast``, and the squared errors of the model and
    the per-country mean baseline to ``forecast_errors``.
    """
    star = Star.at(spark, source)
    lake = Lake.for_output(spark, output, "country_revenue_forecast")
    daily, day_range = materialise_with_metrics(
        star.facts_with(star.day(), star.country())
        .filter("store_country IS NOT NULL")
        .groupBy("store_country", unix_date("full_date").alias("day"))
        .agg(total("revenue").alias("revenue")),
        first=F.min("day"),
        last=F.max("day"),
    )
    cutoff_day = (day_range["last"] or 0) - HORIZON_DAYS
    daily = daily.withColumn("day", col("day") - cutoff_day)
    backtest = (
        forecast(daily.filter("day <= 0"), cutoff_day - (day_range["first"] or 0) + 1)
        .join(daily, ["store_country", "day"], "left")
        .selectExpr(
            "store_country",
            f"date_from_unix_date(day + {cutoff_day}) AS full_date",
            "double(coalesce(revenue, 0)) AS actual_revenue",
            "forecast_revenue",
            "mean_revenue",
        )
    )
    saved_forecast = lake.replace("revenue_forecast", backtest)
    errors = saved_forecast.selectExpr(
        "sum(pow(forecast_revenue - actual_revenue, 2)) AS model_squared_error",
        "sum(pow(mean_revenue - actual_revenue, 2)) AS baseline_squared_error",
    )
    lake.replace("forecast_errors", errors)
    return saved_forecast.drop("mean_revenue")
