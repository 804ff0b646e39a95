"""Connected components, for grouping ids that are transitively linked by shared identifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, greatest, least, lit

from tillroll.operators.lookup import Lookup, join_lookup, join_lookups
from tillroll.workspace import drop_materialised, materialise_with_metrics


def group_by_shared_tokens(node_tokens: DataFrame) -> DataFrame:
    """Compute the ``connected_components`` of ``node`` values that share a non-null ``token``.

    Each node is linked only to the smallest node with the same token, avoiding all-pairs edges.
    ``node_tokens`` is read more than once, so it should be cheap to compute or materialised.
    """
    non_null = node_tokens.select("node", "token").filter("token IS NOT NULL")
    min_nodes = non_null.groupBy("token").agg(F.min("node").alias("other"))
    return connected_components(
        join_lookup(non_null, min_nodes, ["token"]).select("node", "other")
    )


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    In each iteration, a node takes its smallest neighbour as its parent. The edge to the parent is
    then shortcut to the grandparent, and all other edges move to their endpoints' parents. Path
    lengths halve with every iteration and the edge count never grows (Liu and Tarjan, "Simple
    Concurrent Labeling Algorithms for Connected Components", 2019).
    """
    endpoints = input_edges.columns
    next_edges = input_edges.select(
        greatest(*endpoints).alias("high"),
        least(*endpoints).alias("low"),
        lit(True).alias("moved"),
    )
    edges = None
    while True:
        grouped = next_edges.filter("high > low").groupBy("high", "low")
        previous_edges = edges
        edges, metrics = materialise_with_metrics(
            grouped.agg(bool_or("moved").alias("moved")), moved=bool_or("moved")
        )
        if previous_edges is not None:
            drop_materialised(previous_edges)
        if not metrics["moved"]:
            return edges.selectExpr("high AS node", "low AS root")
        next_edges = _contract_edges(edges.drop("moved"))


def _contract_edges(edges: DataFrame) -> DataFrame:
    parents = edges.groupBy("high").agg(F.min("low"))
    parent_lookups = [
        Lookup(parents.toDF(end, f"above_{end}"), [end]) for end in ("high", "low")
    ]
    contracted = join_lookups(edges, parent_lookups).selectExpr(
        "if(low = above_high, high, above_high) AS one",
        "coalesce(above_low, low) AS other",
        "low <> above_high OR above_low IS NOT NULL AS moved",
    )
    return contracted.selectExpr(
        "greatest(one, other) AS high", "least(one, other) AS low", "moved"
    )
