"""Build the full star schema from the flat raw table.

Dimensions are written first and facts are built from the persisted tables, so their keys match.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tillroll.errors import require_equal
from tillroll.functions.parsing import parse_sale_date
from tillroll.operators.lookup import Lookup, join_lookups
from tillroll.operators.many_to_many import join_many_to_many
from tillroll.operators.tables import row_counts
from tillroll.plans.star import dimensions
from tillroll.schema import STAR_SCHEMAS, STORE_ATTRIBUTES, SUPPLIER_ATTRIBUTES
from tillroll.sources.intake import Intake
from tillroll.sources.lake import Lake
from tillroll.workspace import run_concurrently, temporary_steps

log = logging.getLogger(__name__)

_NATURAL_KEYS = (
    "row_id",
    "id AS transaction_id",
    "sale_customer_id AS customer_id",
    "sale_product_id AS product_id",
)
_MEASURES = (
    "sale_total_price AS revenue",
    "sale_quantity AS quantity",
    "double(product_rating) AS review_rating",
)
# Fact columns taken directly from the raw row, with no dimension lookup.
SOURCE_FACT_COLUMNS = (*_NATURAL_KEYS, *_MEASURES)
FACT_COLUMNS = (
    "row_id",
    *(field.split()[0] for field in STAR_SCHEMAS["fact_sales"].split(", ")),
)


def deduplicate_dimension(
    dim_df: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Keep the lowest key per attribute combination, so duplicates cause no join fan-out."""
    return dim_df.groupBy(*attributes).agg(F.min(key).alias(key))


def build_facts_by_supplier_name(
    flat: DataFrame, dim_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Build one fact per raw row and supplier matched by name, so shared names duplicate sales.

    The store join is not null-safe: a store with any null attribute is left unmatched.
    """
    joined_df = _join_dimensions(
        flat,
        Lookup(dim_tables["dim_store"], STORE_ATTRIBUTES),
        Lookup(dim_tables["dim_date"].select("full_date", "date_id"), ["full_date"]),
    ).selectExpr(*SOURCE_FACT_COLUMNS, "store_id", "date_id", "supplier_name")
    suppliers_df = dim_tables["dim_supplier"].select("supplier_name", "supplier_id")
    return join_many_to_many(joined_df, suppliers_df, ["supplier_name"], "left").select(
        *FACT_COLUMNS
    )


def build_one_fact_per_sale(
    flat: DataFrame, dim_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Build exactly one fact per raw row, joining suppliers and stores on all their attributes.

    Both joins are null-safe. Each attribute combination and date must be unique in its dimension.
    """
    joined_df = _join_dimensions(
        flat,
        Lookup(dim_tables["dim_date"].select("full_date", "date_id"), ["full_date"]),
        Lookup(dim_tables["dim_supplier"], SUPPLIER_ATTRIBUTES, nulls_match=True),
        Lookup(dim_tables["dim_store"], STORE_ATTRIBUTES, nulls_match=True),
    )
    return joined_df.selectExpr(
        *_NATURAL_KEYS, "store_id", "supplier_id", "date_id", *_MEASURES
    )


def build_star(flat: DataFrame, lake: Lake) -> dict[str, DataFrame]:
    """Overwrite all six tables, joining suppliers by name, and return the persisted tables."""
    with lake.rewriting(*STAR_SCHEMAS), temporary_steps():
        dim_tables = _write_dimensions(
            flat, lake, dimensions.customer_dimension, dimensions.product_dimension
        )
        return dim_tables | {
            "fact_sales": lake.replace(
                "fact_sales", build_facts_by_supplier_name(flat, dim_tables)
            )
        }


def build_exact_star(flat: DataFrame, lake: Lake) -> dict[str, DataFrame]:
    """Overwrite all six tables with one fact per sale, and reconcile totals against the source."""
    with lake.rewriting(*STAR_SCHEMAS), temporary_steps():
        dim_tables = _write_dimensions(
            flat, lake, dimensions.first_customers, dimensions.first_products
        )
        fact_df = lake.replace("fact_sales", build_one_fact_per_sale(flat, dim_tables))
        validate_sales_totals(flat.selectExpr("sale_total_price AS revenue"), fact_df)
        return dim_tables | {"fact_sales": fact_df}


def validate_sales_totals(source_df: DataFrame, target_df: DataFrame) -> None:
    """Fail the job unless both DataFrames have the same row count and total ``revenue``."""
    dfs = {"given": source_df, "stored": target_df}
    steps = {
        name: df.agg(count("*"), F.sum("revenue")).first for name, df in dfs.items()
    }
    expected, actual = run_concurrently(source_df.sparkSession, steps).values()
    require_equal("rows and revenue of the fact table", tuple(expected), tuple(actual))


def star_build(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build and write the star schema, joining suppliers by name, and return the fact table.

    A sale is counted once for every supplier with a matching name.
    ``fact_source_reconciliation`` reports this fan-out; ``star_build_one_fact_per_sale`` avoids it.
    """
    flat = Lake(spark, source).read("flat_sales")
    star_tables = build_star(flat, Lake.for_output(spark, output, "star_build"))
    if log.isEnabledFor(logging.INFO):
        log.info(
            "row counts: %s",
            dict(row_counts({"flat_sales": flat, **star_tables}).collect()),
        )
    return star_tables["fact_sales"]


def star_build_one_fact_per_sale(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build and write a star schema with one fact per sale and unique customer and product IDs."""
    lake = Lake.for_output(spark, output, "star_build_one_fact_per_sale")
    return build_exact_star(Lake(spark, source).read("flat_sales"), lake)["fact_sales"]


def _join_dimensions(flat: DataFrame, *lookups: Lookup) -> DataFrame:
    return join_lookups(
        flat.withColumn("full_date", parse_sale_date()), lookups, spread_by="row_id"
    )


def _write_dimensions(
    flat: DataFrame,
    lake: Lake,
    customer_builder: Callable[[DataFrame], DataFrame],
    product_builder: Callable[[DataFrame], DataFrame],
) -> dict[str, DataFrame]:
    builders = {
        "dim_customer": customer_builder,
        "dim_product": product_builder,
        "dim_store": dimensions.store_dimension,
        "dim_supplier": dimensions.supplier_dimension,
        "dim_date": dimensions.date_dimension,
    }

    def write_dimension(name: str) -> DataFrame:
        return lake.replace(name, builders[name](flat))

    write_steps = {name: partial(write_dimension, name) for name in builders}
    reset_step = {"claims": partial(Intake(lake, "fact_sales").start_over, flat)}
    results = run_concurrently(lake.spark, write_steps | reset_step)
    return {name: results[name] for name in builders}
