"""The five dimension tables, each derived from the flat raw table."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tillroll.functions.measures import total
from tillroll.functions.parsing import parse_sale_date
from tillroll.operators.ordered import add_row_numbers
from tillroll.operators.picking import first_per_key
from tillroll.schema import CUSTOMER_ATTRIBUTES, STORE_ATTRIBUTES, SUPPLIER_ATTRIBUTES
from tillroll.sources.lake import Lake

log = logging.getLogger(__name__)


def select_customer_records(flat: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the ``dim_customer`` columns and ``extra_cols`` from each raw row."""
    return flat.selectExpr(
        "sale_customer_id AS customer_id", *CUSTOMER_ATTRIBUTES, *extra_cols
    )


def select_product_records(flat: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the ``dim_product`` columns and ``extra_cols`` from each raw row."""
    return flat.selectExpr(
        "sale_product_id AS product_id",
        "product_name",
        "product_category",
        "double(product_rating) AS product_rating",
        "product_reviews",
        *extra_cols,
    )


def first_customers(flat: DataFrame) -> DataFrame:
    """Return the first loaded record for each customer ID."""
    return _get_first_records(select_customer_records(flat, "row_id"))


def first_products(flat: DataFrame) -> DataFrame:
    """Return the first loaded record for each product ID."""
    return _get_first_records(select_product_records(flat, "row_id"))


def customer_dimension(flat: DataFrame) -> DataFrame:
    """Return the distinct customer records; an ID may have multiple rows."""
    return select_customer_records(flat).distinct()


def product_dimension(flat: DataFrame) -> DataFrame:
    """Return the distinct product records; an ID may have multiple rows."""
    return select_product_records(flat).distinct()


def store_dimension(flat: DataFrame) -> DataFrame:
    """Return the distinct stores, numbered in order of all attributes for deterministic IDs."""
    return add_row_numbers(
        flat.select(*STORE_ATTRIBUTES).distinct(), STORE_ATTRIBUTES, "store_id"
    )


def supplier_dimension(flat: DataFrame) -> DataFrame:
    """Return the distinct suppliers, numbered in order of all attributes for deterministic IDs."""
    suppliers_df = flat.select(*SUPPLIER_ATTRIBUTES).distinct()
    return add_row_numbers(suppliers_df, SUPPLIER_ATTRIBUTES, "supplier_id")


def get_distinct_sale_dates(flat: DataFrame) -> DataFrame:
    """Return the distinct parseable sale dates, with their year, month and day."""
    dates_df = flat.select(parse_sale_date().alias("full_date")).distinct().dropna()
    return dates_df.selectExpr(
        "full_date",
        "year(full_date) AS year",
        "month(full_date) AS month",
        "day(full_date) AS day",
    )


def date_dimension(flat: DataFrame) -> DataFrame:
    """Return the sale dates numbered chronologically. Different formats of a date share one ID."""
    return add_row_numbers(get_distinct_sale_dates(flat), ["full_date"], "date_id")


def star_dim_customer(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build the customer dimension from the flat raw table."""
    lake = Lake.for_output(spark, output, "star_dim_customer")
    return lake.replace(
        "dim_customer", customer_dimension(_read_flat_sales(spark, source))
    )


def star_dim_product(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build the product dimension from the flat raw table."""
    lake = Lake.for_output(spark, output, "star_dim_product")
    return lake.replace(
        "dim_product", product_dimension(_read_flat_sales(spark, source))
    )


def star_dim_store(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build the store dimension with gapless, deterministic surrogate keys."""
    lake = Lake.for_output(spark, output, "star_dim_store")
    return lake.replace("dim_store", store_dimension(_read_flat_sales(spark, source)))


def star_dim_supplier(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build the supplier dimension with gapless, deterministic surrogate keys."""
    lake = Lake.for_output(spark, output, "star_dim_supplier")
    return lake.replace(
        "dim_supplier", supplier_dimension(_read_flat_sales(spark, source))
    )


def star_dim_date(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build the date dimension from the sale dates, and log how many rows fail date parsing.

    The raw table is scanned once to write ``sale_date_spellings``, which holds each distinct date
    string with its parsed date and row count.
    """
    lake = Lake.for_output(spark, output, "star_dim_date")
    counts_df = (
        _read_flat_sales(spark, source)
        .groupBy("sale_date")
        .agg(count("*").alias("row_count"))
    )
    parsed_df = lake.replace(
        "sale_date_spellings", counts_df.withColumn("full_date", parse_sale_date())
    )
    unparseable_df = parsed_df.filter("sale_date IS NOT NULL AND full_date IS NULL")
    log.info(
        "%d rows have an unreadable date",
        unparseable_df.agg(total("row_count")).first()[0],
    )
    return lake.replace("dim_date", date_dimension(parsed_df))


def _get_first_records(records_df: DataFrame) -> DataFrame:
    key, *attributes = records_df.drop("row_id").columns
    return first_per_key(records_df.dropna(subset=[key]), [key], "row_id", attributes)


def _read_flat_sales(spark: SparkSession, source: str) -> DataFrame:
    return Lake(spark, source).read("flat_sales")
