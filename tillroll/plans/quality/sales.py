"""Checks for issues that distort revenue: sales duplicated by join fan-out and price outliers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, lit

from tillroll.functions.measures import as_double, total
from tillroll.operators.lookup import join_lookup
from tillroll.operators.ordered import rank_distinct_values
from tillroll.schema import SUPPLIER_ATTRIBUTES
from tillroll.sources.lake import Lake


def reconcile(flat_sales: DataFrame) -> DataFrame:
    """Compare each source file's row count, revenue and quantity with the resulting fact totals.

    Each source row fans out to one fact per supplier with a matching name. Fact totals are
    computed without building the fact table.
    """
    supplier_name_counts = (
        flat_sales.select(*SUPPLIER_ATTRIBUTES)
        .distinct()
        .groupBy("supplier_name")
        .count()
    )
    fan_out = coalesce("count", lit(1))
    measures = {
        "rows": lit(1),
        "revenue": flat_sales.sale_total_price,
        "quantity": flat_sales.sale_quantity,
    }
    agg_exprs = []
    for name, value in measures.items():
        agg_exprs += [
            total(value).alias(f"source_{name}"),
            total(value * fan_out).alias(f"fact_{name}"),
        ]
    totals_match = expr(
        " AND ".join(f"source_{name} = fact_{name}" for name in measures)
    )
    return (
        join_lookup(
            flat_sales, supplier_name_counts, ["supplier_name"], spread_by="row_id"
        )
        .groupBy("source_file")
        .agg(*agg_exprs)
        .withColumn("reconciled", totals_match)
        .withColumns(
            {name: as_double(name) for name in ("source_revenue", "fact_revenue")}
        )
    )


def find_price_outliers(flat_sales: DataFrame, factor: int = 3) -> DataFrame:
    """Find sales whose unit price is more than ``factor`` times above or below the product median.

    Uses the exact lower median, computed from the row counts of each product's distinct prices.
    """
    unit_prices = flat_sales.filter(
        "sale_product_id IS NOT NULL AND sale_quantity > 0 AND sale_total_price > 0"
    ).selectExpr(
        "row_id",
        "sale_product_id AS product_id",
        "cast(sale_total_price / sale_quantity AS decimal(10,2)) AS unit_price",
    )
    medians = (
        rank_distinct_values(unit_prices, ["product_id"], "unit_price")
        .filter("2 * ahead < group_rows AND 2 * (ahead + ties) >= group_rows")
        .selectExpr(
            "product_id", "unit_price AS median_price", "group_rows AS product_rows"
        )
    )
    return (
        join_lookup(unit_prices, medians, ["product_id"], "inner", spread_by="row_id")
        .filter(
            f"unit_price > {factor} * median_price OR median_price > {factor} * unit_price"
        )
        .select(*unit_prices.columns, "median_price", "product_rows")
    )


def fact_source_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile each source file's sales with the fact rows that ``star_build`` produces."""
    return reconcile(Lake(spark, source).read("flat_sales"))


def unit_price_outliers(spark: SparkSession, source: str, factor: int = 3) -> DataFrame:
    """Find sales whose unit price is an outlier relative to the product's median."""
    return find_price_outliers(Lake(spark, source).read("flat_sales"), factor)
