"""Functional dependency checks for the natural keys used by the warehouse and star schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)

from tillroll.functions.measures import total
from tillroll.operators.tables import union_by_name
from tillroll.schema import SALE_COLUMNS
from tillroll.sources.lake import Lake

# Maps each column that a job uses as a key to the entity it identifies.
ENTITY_BY_KEY = {
    "sale_customer_id": "customer",
    "sale_seller_id": "seller",
    "sale_product_id": "product",
    "store_name": "store",
    "store_phone": "store",
    "supplier_name": "supplier",
    "supplier_phone": "supplier",
}


def get_dependent_attributes(key: str) -> list[str]:
    """Return the other sale columns that describe the entity identified by ``key``."""
    prefix = f"{ENTITY_BY_KEY[key]}_"
    return [name for name in SALE_COLUMNS if name.startswith(prefix) and name != key]


def count_dependency_violations(
    df: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """For each attribute, count the keys with conflicting values and the rows affected.

    A key has conflicting values if the min and max of their 64-bit hashes differ. This needs only
    two numbers per key and attribute, whereas a distinct count would shuffle all distinct values.
    """

    def build_conflict_expr(name: str) -> str:
        hash_expr = f"if({name} IS NULL, NULL, xxhash64({name}))"
        return f"min({hash_expr}) < max({hash_expr}) AS {name}"

    conflicts_by_key = (
        df.dropna(subset=[key])
        .groupBy(key)
        .agg(
            count("*").alias("rows"),
            *(expr(build_conflict_expr(name)) for name in attributes),
        )
    )
    attribute_metrics = (
        struct(
            lit(key).alias("key_column"),
            lit(name).alias("attribute"),
            count("*").alias("keys"),
            count_if(name).alias("conflicting_keys"),
            total(when(col(name), col("rows"))).alias("conflicting_rows"),
        )
        for name in attributes
    )
    return conflicts_by_key.agg(array(*attribute_metrics).alias("findings")).select(
        inline("findings")
    )


def key_dependency_check(spark: SparkSession, source: str) -> DataFrame:
    """For each key column the jobs rely on, count the key values with conflicting attributes.

    These conflicts are exactly where deduplicating by customer, seller or product id loses data,
    and where joining to a store or supplier on name or phone duplicates sales.
    """
    flat_sales = Lake(spark, source).read("flat_sales")
    return union_by_name(
        count_dependency_violations(flat_sales, key, get_dependent_attributes(key))
        for key in ENTITY_BY_KEY
    )
