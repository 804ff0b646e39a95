"""PageRank on an undirected bipartite graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tillroll.operators.lookup import join_lookup
from tillroll.operators.tables import union_by_name
from tillroll.workspace import drop_materialised, materialise, materialise_with_metrics

NEIGHBOURS_PER_PART = 5_000
ITERATIONS_PER_CHECKPOINT = 5

_NODE_KEY = ["is_left", "node"]


def bipartite_pagerank(
    edges_df: DataFrame, iterations: int, damping: float = 0.85
) -> DataFrame:
    """Return ``is_left``, ``node``, ``degree`` and ``score`` per node of a two-column edge list.

    Adjacency lists are split into buckets of bounded size to avoid skew. A high-degree node's
    buckets are spread across tasks, and only its score is replicated to them. Its incoming
    contributions are partially aggregated before the shuffle.
    """
    bidirectional_expr = (
        "inline(array(struct(true, a, b), struct(false, b AS a, a AS b)))"
    )
    distinct_edges_df = edges_df.toDF("a", "b").distinct()
    directed_edges_df = materialise(
        distinct_edges_df.selectExpr(
            f"{bidirectional_expr} AS (is_left, node, neighbour)"
        )
    )
    nodes_df, metrics = materialise_with_metrics(
        directed_edges_df.groupBy(*_NODE_KEY).agg(count("*").alias("degree")),
        size=count("*"),
    )
    uniform_score = 1 / max(metrics["size"], 1)

    num_buckets = ceil(col("degree") / NEIGHBOURS_PER_PART)
    adjacency_df = materialise(
        join_lookup(directed_edges_df, nodes_df, _NODE_KEY)
        .groupBy(*_NODE_KEY, pmod(xxhash64("neighbour"), num_buckets).alias("part"))
        .agg(collect_list("neighbour").alias("neighbours"))
    )
    bucket_ids = explode(sequence(lit(0), num_buckets - 1)).alias("part")
    updated_score = (1 - damping) * uniform_score + damping * F.sum("share")

    scores_df = checkpoint_df = nodes_df.withColumn("score", lit(uniform_score))
    for iteration in range(1, iterations + 1):
        outgoing_df = scores_df.select(
            *_NODE_KEY, bucket_ids, expr("score / degree AS share")
        )
        contributions_df = outgoing_df.join(
            adjacency_df, [*_NODE_KEY, "part"]
        ).selectExpr("NOT is_left AS is_left", "explode(neighbours) AS node", "share")
        scores_df = (
            union_by_name([contributions_df, nodes_df])
            .groupBy(*_NODE_KEY)
            .agg(F.max("degree").alias("degree"), updated_score.alias("score"))
        )
        if iteration % ITERATIONS_PER_CHECKPOINT == 0:
            scores_df = materialise(scores_df)
            drop_materialised(checkpoint_df)
            checkpoint_df = scores_df
    return scores_df
