"""Centrality in the bipartite supplier-store graph."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.pagerank import bipartite_pagerank
from tillroll.plans.star.stored import Star


def supply_network_rank(
    spark: SparkSession, source: str, iterations: int = 20
) -> DataFrame:
    """Compute PageRank for each supplier and store over the distinct supplier-store edges."""
    edge_columns = ["supplier_id", "store_id"]
    edges = Star.at(spark, source).facts_with(having=edge_columns).select(*edge_columns)
    return bipartite_pagerank(edges, iterations).selectExpr(
        "if(is_left, 'supplier', 'store') AS node_type",
        "node AS node_id",
        "degree",
        "score",
    )
