"""Reports maintained by streaming aggregation.

Every metric is a sum, count, min or max, so results do not depend on arrival order or batch
boundaries, and partial aggregation reduces a hot key's rows before the shuffle.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    date_sub,
    max_by,
    sort_array,
    struct,
    to_date,
)

from tillroll.functions.measures import total
from tillroll.functions.ordering import sort_key
from tillroll.functions.parsing import parse_sale_date
from tillroll.operators.tables import union_by_name
from tillroll.plans.incremental.loads import (
    MONTH_KEY,
    aggregate_monthly_measures,
    build_monthly_report,
)
from tillroll.sources.keyed_table import KeyedTable
from tillroll.sources.lake import Lake
from tillroll.streaming.runner import DEFAULT_NUM_BATCHES, Stream

WINDOW_DAYS = 7
LATE_AFTER_DAYS = 30
TOP_PRODUCTS = 10
TOP_PRODUCTS_TABLE = "live_top_products"

_LOAD_ORDER = ("loaded_at", "row_id")


def stream_monthly_trends(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Maintain the monthly sales report, updating past months for late-arriving sales."""
    lake = Lake.for_output(spark, output, "stream_monthly_trends")
    stream = Stream(lake, "live_monthly_trends", batches)
    columns = ("id", "sale_date", "sale_total_price", "sale_quantity")
    sales = stream.follow_table(source, "flat_sales", columns)
    return stream.keep_current(
        build_monthly_report(aggregate_monthly_measures(sales)), MONTH_KEY
    )


def stream_customer_totals(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Maintain one row per customer with the latest attributes and lifetime spend."""
    lake = Lake.for_output(spark, output, "stream_customer_totals")
    stream = Stream(lake, "live_customers", batches)
    attributes = ("customer_email", "customer_country")
    columns = (
        *_LOAD_ORDER,
        *attributes,
        "sale_customer_id",
        "sale_date",
        "sale_total_price",
    )
    customer_totals = (
        stream.follow_table(source, "flat_sales", columns)
        .dropna(subset=["sale_customer_id"])
        .withColumn("day", parse_sale_date())
        .groupBy(col("sale_customer_id").alias("customer_id"))
        .agg(
            *map(_latest, attributes),
            count("*").alias("sales_count"),
            total("sale_total_price").cast("double").alias("total_spent"),
            F.min("day").alias("first_sale"),
            F.max("day").alias("last_sale"),
        )
    )
    return stream.keep_current(customer_totals, ["customer_id"])


def stream_load_monitor(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Count rows, invalid dates, missing IDs and late sales over sliding seven-day windows."""
    stream = Stream(
        Lake.for_output(spark, output, "stream_load_monitor"), "feed_health", batches
    )
    id_columns = ("sale_customer_id", "sale_seller_id", "sale_product_id")
    quality_flags = (
        stream.follow_table(
            source, "flat_sales", ("loaded_at", "sale_date", *id_columns)
        )
        .withColumns({"day": parse_sale_date(), "load_day": to_date("loaded_at")})
        .selectExpr(
            "load_day",
            "day IS NULL AS bad_date",
            f"{' OR '.join(f'{name} IS NULL' for name in id_columns)} AS missing_id",
            f"datediff(load_day, day) > {LATE_AFTER_DAYS} AS late",
        )
    )
    flag_counts = (
        count_if(name).alias(f"{name}_rows") for name in quality_flags.columns[1:]
    )
    window_metrics = (
        quality_flags.selectExpr(
            "*", f"explode(sequence(0, {WINDOW_DAYS - 1})) AS days_open"
        )
        .groupBy(date_sub("load_day", "days_open").alias("window_start"))
        .agg(count("*").alias("row_count"), *flag_counts)
    )
    return stream.keep_current(window_metrics, ["window_start"])


def stream_top_products(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Maintain a ranking of the ten best-selling products as sales arrive.

    After each batch, the ranking is recomputed from the previous top ten and the updated products.
    The full totals table is read only when returns have reduced a ranked product's quantity. The
    ranking is replaced atomically.
    """
    lake = Lake.for_output(spark, output, "stream_top_products")
    stream = Stream(lake, "live_product_totals", batches)
    columns = (
        *_LOAD_ORDER,
        "sale_product_id",
        "product_name",
        "sale_quantity",
        "sale_total_price",
    )
    product_totals = (
        stream.follow_table(source, "flat_sales", columns)
        .dropna(subset=["sale_product_id"])
        .groupBy(col("sale_product_id").alias("product_id"))
        .agg(
            _latest("product_name"),
            total("sale_quantity").alias("total_quantity"),
            total("sale_total_price").cast("double").alias("total_revenue"),
        )
    )

    def publish_ranking(updates: DataFrame, totals_table: KeyedTable) -> None:
        candidates = updates
        if lake.has(TOP_PRODUCTS_TABLE):
            previous_top = lake.read(TOP_PRODUCTS_TABLE).drop("position")
            previous_quantities = broadcast(
                previous_top.selectExpr("product_id", "total_quantity AS was")
            )
            updated_top = updates.join(previous_quantities, "product_id")
            decreased_by_id = dict(
                updated_top.selectExpr("product_id", "total_quantity < was").collect()
            )
            unchanged_top = previous_top.filter(
                ~col("product_id").isin(*decreased_by_id)
            )
            candidates = (
                totals_table.read()
                if any(decreased_by_id.values())
                else union_by_name([updates, unchanged_top])
            )
        order = sort_key("-total_quantity", "product_id")
        entries = sort_array(collect_list(struct(order, struct("*").alias("product"))))
        top_products = (
            candidates.orderBy(order).limit(TOP_PRODUCTS).agg(entries.alias("entries"))
        )
        ranking = top_products.selectExpr(
            "posexplode(entries.product) AS (place, product)"
        )
        lake.swap(
            TOP_PRODUCTS_TABLE, ranking.selectExpr("place + 1 AS position", "product.*")
        )

    stream.keep_current(product_totals, ["product_id"], publish_ranking)
    return lake.read(TOP_PRODUCTS_TABLE)


def _latest(name: str) -> Column:
    return max_by(name, struct(*_LOAD_ORDER)).alias(name)
