"""Product and seller rankings, and correlations between ratings and sales."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    expr,
    min_by,
    monotonically_increasing_id,
)

from tillroll.functions.measures import as_double, safe_divide, total
from tillroll.operators.lookup import Lookup, join_lookup, join_lookups
from tillroll.operators.ordered import add_window_columns, rank_distinct_values
from tillroll.operators.picking import top_per_group
from tillroll.plans.reports.totals import average_rating
from tillroll.plans.star.stored import Star
from tillroll.sources.lake import Lake
from tillroll.workspace import materialise


def top_products_per_store(
    spark: SparkSession, source: str, count: int = 10
) -> DataFrame:
    """Return each store's top products by units sold, counting each fact once."""
    star = Star.at(spark, source)
    names = star.products.groupBy("product_id").agg(
        F.min("product_name").alias("product_name")
    )
    sales = (
        star.facts_with(Lookup(names, ["product_id"], "inner"), having=["store_id"])
        .groupBy("store_id", "product_id", "product_name")
        .agg(
            total("quantity").alias("total_quantity"),
            total("revenue").alias("total_revenue"),
        )
    )
    top_products = top_per_group(
        sales, ["store_id"], [desc("total_quantity"), "product_id"], count
    )
    return top_products.join(star.stores, "store_id").select(
        "store_id",
        "position",
        "store_name",
        "product_id",
        "product_name",
        "total_quantity",
        as_double("total_revenue"),
    )


def product_revenue_concentration(spark: SparkSession, source: str) -> DataFrame:
    """Rank all products by revenue and compute the cumulative share for Pareto analysis."""
    facts = Star.at(spark, source).facts_with(having=["product_id"])
    ranked = add_window_columns(
        facts.groupBy("product_id").agg(total("revenue").alias("total_revenue")),
        group=[],
        order=[desc("total_revenue"), "product_id"],
        running={"position": "1", "running_revenue": "total_revenue"},
        overall={"all_revenue": "total_revenue"},
    )
    return ranked.select(
        "product_id",
        as_double("total_revenue"),
        "position",
        as_double("running_revenue"),
        safe_divide("running_revenue", "all_revenue").alias("running_share"),
    )


def seller_ranking(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate sales per seller and rank by revenue within the seller's first recorded country."""
    flat_sales = Lake(spark, source).read("flat_sales")
    sellers = materialise(
        flat_sales.dropna(subset=["sale_seller_id"])
        .groupBy(col("sale_seller_id").alias("seller_id"))
        .agg(
            min_by("seller_country", "row_id").alias("seller_country"),
            F.count("*").alias("sales_count"),
            count_distinct("sale_customer_id").alias("customer_count"),
            count_distinct("sale_product_id").alias("product_count"),
            total("sale_total_price").alias("total_revenue"),
        )
    )
    join_keys = ["seller_country", "total_revenue"]
    ranks = rank_distinct_values(
        sellers, ["seller_country"], "total_revenue", descending=True
    )
    ranked = join_lookup(sellers, ranks, join_keys, "inner", nulls_match=True)
    return ranked.select(
        *sellers.drop("total_revenue").columns,
        as_double("total_revenue"),
        (col("ahead") + 1).alias("country_rank"),
    )


def rating_units_correlation(spark: SparkSession, source: str) -> DataFrame:
    """Correlate average product rating with units sold and revenue.

    Returns Pearson coefficients for both, plus Spearman's for units, which is robust to outliers.
    """
    products = materialise(
        Star.at(spark, source)
        .facts_with(having=["product_id"])
        .groupBy("product_id")
        .agg(
            average_rating(),
            total("quantity").alias("units"),
            total("revenue").alias("revenue"),
        )
        .filter("avg_rating IS NOT NULL")
        .selectExpr("avg_rating AS rating", "units", "revenue")
    )
    measures = ["rating", "units"]
    ranks = rank_distinct_values(
        products.unpivot([], measures, "measure", "value"), ["measure"], "value"
    )
    rank_lookups = [
        Lookup(
            ranks.filter(col("measure") == name).selectExpr(
                f"value AS {name}", f"ahead + (ties + 1) / 2 AS {name}_rank"
            ),
            [name],
        )
        for name in measures
    ]
    return join_lookups(
        products, rank_lookups, spread_by=monotonically_increasing_id()
    ).agg(
        F.count("*").alias("product_count"),
        _pearson("rating", "units").alias("units_correlation"),
        _pearson("rating", "revenue").alias("revenue_correlation"),
        _pearson("rating_rank", "units_rank").alias("rank_correlation"),
    )


def _pearson(x: str, y: str) -> Column:
    """Return the Pearson correlation, or null if either column is constant.

    Constant columns are detected with min and max, since rounding can make their variance non-zero.
    """
    correlation = f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y}))"
    return expr(f"if(min({x}) < max({x}) AND min({y}) < max({y}), {correlation}, NULL)")
