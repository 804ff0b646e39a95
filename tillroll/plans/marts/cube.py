"""Sales cube by year, product category and store country.

Distinct customer counts are not additive, so a plain cube would shuffle eight copies of its input.
Instead, for each grouping set, only a customer's first cell in each subtotal is flagged. These
flags are additive, so the cube itself runs over one pre-aggregated row per cell.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lag, lit

from tillroll.operators.lookup import Lookup
from tillroll.plans.star.stored import Star

# The cube dimensions and the bit each sets in ``rolled_up`` when it is aggregated away.
GROUPING_BITS = {"year": 4, "product_category": 2, "store_country": 1}


def sales_cube(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate sales by year, product category and store country, including all subtotals.

    ``rolled_up`` is the grouping ID: the three dimensions add 4, 2 and 1 respectively when rolled
    up, which distinguishes a subtotal from a null in the data.
    """
    star = Star.at(spark, source)
    year_lookup = Lookup(star.dates.select("date_id", "year"), ["date_id"])
    customer_flags = _build_distinct_customer_flags()
    customer_count_cols = ["customers_0", *customer_flags]
    cells = (
        star.facts_with(year_lookup, star.category(), star.country("left"))
        .groupBy(*GROUPING_BITS, "customer_id")
        .agg(count("*").alias("facts"), *_sum_columns("revenue", "quantity"))
        .withColumns(customer_flags)
        .groupBy(*GROUPING_BITS)
        .agg(
            count("customer_id").alias("customers_0"),
            *_sum_columns("facts", "revenue", "quantity", *customer_flags),
        )
    )
    cube = cells.cube(*GROUPING_BITS).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        *_sum_columns("facts", "revenue", "quantity", *customer_count_cols),
    )
    return cube.selectExpr(
        "rolled_up",
        *GROUPING_BITS,
        "facts AS fact_count",
        f"array({', '.join(customer_count_cols)})[rolled_up] AS customer_count",
        "double(revenue) AS total_revenue",
        "quantity AS total_quantity",
    )


def _build_distinct_customer_flags() -> dict[str, Column]:
    """Build 0/1 flags marking a customer's first cell in each subtotal, for grouping IDs 1 to 7.

    Every subset of three dimensions is a prefix of one of their rotations, so three sorts suffice.
    Each window partition has one row per cell, regardless of the customer's purchase volume. Pass
    only plain columns to ``lag``: Spark would evaluate any other expression before the shuffle and
    shuffle it as an extra column.
    """
    dimensions, is_first = list(GROUPING_BITS), {}
    for offset in range(len(dimensions)):
        sort_cols = dimensions[offset:] + dimensions[:offset]
        customer_window = Window.partitionBy("customer_id").orderBy(*sort_cols)
        prefix_changed = lit(False)
        for prefix_len, column in enumerate(["customer_id", *sort_cols[:-1]]):
            prefix_changed |= ~col(column).eqNullSafe(lag(column).over(customer_window))
            grouping_id = sum(GROUPING_BITS[name] for name in sort_cols[prefix_len:])
            is_first[grouping_id] = prefix_changed
    has_customer = isnotnull("customer_id")
    return {
        f"customers_{n}": (has_customer & is_first[n]).cast("int")
        for n in sorted(is_first)
    }


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]
