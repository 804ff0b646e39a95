"""Entity resolution for duplicate customers, suppliers and stores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    min_by,
)

from tillroll.functions.measures import total
from tillroll.functions.text import extract_digits, normalize_text
from tillroll.operators.components import group_by_shared_tokens
from tillroll.operators.lookup import join_lookup
from tillroll.operators.near_duplicates import find_pairs_within_one_edit
from tillroll.plans.star.stored import Star
from tillroll.sources.lake import Lake
from tillroll.workspace import materialise


def customer_identity_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group customer ids that are transitively linked by shared email addresses.

    Each group is identified by its smallest customer id and includes its size and total spend.
    """
    flat_sales = (
        Lake(spark, source).read("flat_sales").dropna(subset=["sale_customer_id"])
    )
    group_keys = col("sale_customer_id").alias("node"), normalize_text(
        "customer_email"
    ).alias("token")
    customer_emails = materialise(
        flat_sales.groupBy(*group_keys).agg(F.sum("sale_total_price").alias("spent"))
    )
    customers = customer_emails.groupBy("node").agg(F.sum("spent").alias("spent"))
    members = _add_component_roots(customers, customer_emails)
    groups = members.groupBy("root").agg(
        count("*").alias("group_size"),
        total("spent").cast("double").alias("group_spent"),
    )
    return join_lookup(members, groups, ["root"]).selectExpr(
        "node AS customer_id", "root AS group_id", "group_size", "group_spent"
    )


def supplier_identity_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group suppliers into firms, transitively linked by shared phone numbers or email addresses.

    Each firm takes the id and name of its lowest-id supplier and includes its size and revenue.
    """
    star = Star.at(spark, source)
    suppliers = star.suppliers.withColumnRenamed("supplier_id", "node")
    contact_tokens = array(
        concat(lit("tel:"), extract_digits("supplier_phone")),
        concat(lit("mailto:"), normalize_text("supplier_email")),
    )
    supplier_revenue = star.facts.groupBy(col("supplier_id").alias("node")).agg(
        F.sum("revenue").alias("revenue")
    )
    members = _add_component_roots(
        suppliers.select("node", "supplier_name").join(
            supplier_revenue, "node", "left"
        ),
        suppliers.select("node", explode(contact_tokens).alias("token")),
    )
    firms = members.groupBy("root").agg(
        min_by("supplier_name", "node").alias("firm_name"),
        count("*").alias("firm_size"),
        total("revenue").cast("double").alias("firm_revenue"),
    )
    return join_lookup(members, firms, ["root"]).selectExpr(
        "node AS supplier_id",
        "root AS firm_id",
        "firm_name",
        "firm_size",
        "firm_revenue",
    )


def store_name_near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Find same-city stores whose trimmed names are within edit distance 1, ignoring case."""
    blocking_keys = ["store_city", "store_country"]
    stores = Star.at(spark, source).stores.select(
        col("store_id").alias("id"),
        "store_name",
        normalize_text("store_name").alias("text"),
        *blocking_keys
    )
    return find_pairs_within_one_edit(stores.dropna(), blocking_keys).selectExpr(
        "id AS store_id",
        "other.id AS other_store_id",
        "store_name",
        "other.store_name AS other_store_name",
        "edit_distance",
    )


def _add_component_roots(nodes: DataFrame, node_tokens: DataFrame) -> DataFrame:
    """Add the connected component ``root`` of each distinct ``node``, defaulting to the node."""
    nodes_with_roots = nodes.join(group_by_shared_tokens(node_tokens), "node", "left")
    return materialise(nodes_with_roots.withColumn("root", coalesce("root", "node")))
