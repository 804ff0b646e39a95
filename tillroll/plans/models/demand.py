"""Regression model for the effect of price and rating on units sold."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, expr

from tillroll.functions.text import normalize_text
from tillroll.sources.lake import Lake

MIN_DISTINCT_OFFERS = 10
# Log price and rating are treated as collinear unless 1 - R^2 between them exceeds this value.
COLLINEARITY_THRESHOLD = 1e-12


def fit_demand(flat_sales: DataFrame) -> DataFrame:
    """Fit a least-squares regression of ln(units) on ln(price) and rating for each category.

    With two regressors there is a closed-form solution in terms of means and covariances, so one
    aggregation fits all categories. Coefficients are null if a category has too few distinct
    (price, rating) pairs, or if the regressors are constant or collinear.
    """
    observations = (
        flat_sales.filter(
            "sale_quantity > 0 AND product_price > 0 AND product_rating IS NOT NULL"
        )
        .withColumn("category", normalize_text("product_category"))
        .filter("category IS NOT NULL")
        .selectExpr(
            "category",
            "product_price",
            "product_rating",
            "ln(sale_quantity) AS u",
            "ln(product_price) AS p",
            "double(product_rating) AS r",
        )
    )
    covariance_pairs = ("uu", "pp", "rr", "pr", "pu", "ru")
    moments = observations.groupBy("category").agg(
        count("*").alias("row_count"),
        count_distinct("product_price", "product_rating").alias("offers"),
        *(expr(f"avg({x}) AS {x}") for x in "upr"),
        # Use min and max: merging partial aggregates can give a constant a small non-zero variance.
        *(expr(f"min({x}) < max({x}) AS {x}_varies") for x in "upr"),
        *(expr(f"covar_pop({x}, {y}) AS {x}{y}") for x, y in covariance_pairs),
    )
    not_collinear = f"pp * rr - pr * pr > {COLLINEARITY_THRESHOLD} * pp * rr"
    is_solvable = (
        f"offers >= {MIN_DISTINCT_OFFERS} AND p_varies AND r_varies AND {not_collinear}"
    )
    coefficients = moments.selectExpr(
        "*",
        f"if({is_solvable}, pp * rr - pr * pr, NULL) AS determinant",
        "(rr * pu - pr * ru) / determinant AS price_effect",
        "(pp * ru - pr * pu) / determinant AS rating_effect",
    )
    return coefficients.selectExpr(
        "category",
        "row_count",
        "u - price_effect * p - rating_effect * r AS intercept",
        "price_effect",
        "rating_effect",
        "try_divide(price_effect * pu + rating_effect * ru, if(u_varies, uu, 0)) AS r_squared",
    )


def demand_price_rating_model(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the effect of price and rating on units per sale for each category."""
    return fit_demand(Lake(spark, source).read("flat_sales"))
