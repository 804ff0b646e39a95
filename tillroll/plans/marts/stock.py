"""Stock at risk of expiring before it sells."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit, max_by, struct, to_date, when

from tillroll.functions.measures import total
from tillroll.functions.parsing import declared, parse_sale_date
from tillroll.sources.lake import Lake

_STOCK_COLUMNS = ("product_quantity", "product_price", "product_expiry_date")


def stock_expiry_risk(spark: SparkSession, source: str, days: int = 90) -> DataFrame:
    """List products projected to have unsold stock at expiry, given the current sales rate.

    The as-of date is the date of the latest load. The sales rate covers the last ``days`` days, net
    of returns. Stock, list price and expiry date come from the product's latest row.
    """
    flat_sales = Lake(spark, source).read("flat_sales")
    as_of_date = lit(flat_sales.agg(to_date(F.max("loaded_at"))).first()[0]).cast(
        "date"
    )
    is_recent = datediff(as_of_date, parse_sale_date()).between(0, days - 1)
    products = (
        flat_sales.dropna(subset=["sale_product_id"])
        .groupBy(col("sale_product_id").alias("product_id"))
        .agg(
            max_by(struct(*_STOCK_COLUMNS), struct("loaded_at", "row_id")).alias(
                "latest"
            ),
            total(when(is_recent, col("sale_quantity"))).alias("recent_units"),
        )
        .select("product_id", "recent_units", "latest.*")
        .withColumn("days_left", datediff(declared("product_expiry_date"), as_of_date))
    )
    projected_units_sold = (
        f"greatest(recent_units, 0) * greatest(days_left, 0) div {days}"
    )
    return (
        products.filter("days_left IS NOT NULL")
        .selectExpr(
            "product_id",
            "product_quantity AS stock_units",
            "recent_units",
            "days_left",
            f"product_quantity - {projected_units_sold} AS units_at_risk",
            "double(units_at_risk * product_price) AS value_at_risk",
        )
        .filter("units_at_risk > 0")
    )
