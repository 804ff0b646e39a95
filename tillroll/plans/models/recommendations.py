"""Product recommendations based on the purchases of similar customers.

Customers and products are clustered by label propagation that optimises modularity
(Barber, "Modularity and community detection in bipartite networks", 2007). Each customer is then
recommended their cluster's most popular products that they have not bought. Every step is linear
in the number of purchases: there is no customer-product cross join and no self-join of purchases.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    desc,
    grouping,
    lit,
    struct,
    unix_date,
    when,
)

from tillroll.operators.lookup import Lookup, join_lookup, join_lookups
from tillroll.operators.ordered import add_window_columns
from tillroll.operators.picking import top_per_group
from tillroll.operators.tables import union_by_name
from tillroll.plans.star.stored import Star
from tillroll.sources.lake import Lake
from tillroll.workspace import materialise, materialise_with_metrics

HOLDOUT_DAYS = 90
REFINEMENT_ITERATIONS = 2
RANKS_PER_BLOCK = 10_000

_PURCHASE_KEY = ["customer_id", "product_id"]


def cluster_customers(purchases: DataFrame, num_purchases: int) -> DataFrame:
    """Return each ``customer_id`` with its cluster (``taste``) and purchase count (``degree``).

    Each customer's label is initialised to their least popular product. Products and customers are
    then alternately assigned to the cluster where their purchase count most exceeds the count
    expected by chance, given ``num_purchases`` purchases overall.
    """
    initial_label = F.min(struct("product_id_degree", "product_id"))[
        "product_id"
    ].alias("taste")
    customers = materialise(
        purchases.groupBy("customer_id").agg(
            initial_label, F.count("*").alias("degree")
        )
    )
    for _ in range(REFINEMENT_ITERATIONS):
        products = _propagate_cluster_labels(
            purchases, num_purchases, "product_id", customers
        )
        customers = _propagate_cluster_labels(
            purchases, num_purchases, "customer_id", products
        )
    return customers


def generate_candidates(purchase_history: DataFrame, top_k: int) -> DataFrame:
    """Return unpurchased candidate products for each customer, including their ``top_k`` best.

    Candidates come from two popularity rankings: the cluster's and, for ``is_general`` rows, the
    global one. ``score`` is the product's buyer count in the cluster, plus a fractional tie-breaker
    for its overall buyer count. A customer with n purchases can exclude at most n of a ranking's
    first n + ``top_k`` products, so truncating the ranking there gives exact results.
    """
    deduplicated, metrics = materialise_with_metrics(
        purchase_history.distinct(), total=F.count("*")
    )
    degree_lookups = [
        Lookup(
            deduplicated.groupBy(key).agg(F.count("*").alias(f"{key}_degree")), [key]
        )
        for key in _PURCHASE_KEY
    ]
    purchases = materialise(join_lookups(deduplicated, degree_lookups))
    customers = cluster_customers(purchases, metrics["total"])

    clustered = join_lookup(purchases, customers.drop("degree"), ["customer_id"])
    grouped = clustered.groupingSets(
        [["taste", "product_id"], ["product_id"]], "taste", "product_id"
    )
    tie_breaker = F.max("product_id_degree") / (metrics["total"] + 1)
    score = when(grouping("taste") == 0, F.count("*")).otherwise(0) + tie_breaker
    rankings = add_window_columns(
        grouped.agg(score.alias("score")),
        ["taste"],
        [desc("score"), "product_id"],
        running={"place": "1"},
    )
    candidates = join_lookup(
        _generate_candidate_ranks(customers, top_k),
        rankings,
        ["taste", "place"],
        "inner",
        True,
    )
    return candidates.join(deduplicated, _PURCHASE_KEY, "left_anti").selectExpr(
        *_PURCHASE_KEY, "score", "taste IS NULL AS is_general"
    )


def select_top_candidates(candidates: DataFrame, top_k: int) -> DataFrame:
    """Return the ``top_k`` highest-scoring distinct products for each customer."""
    deduplicated = candidates.groupBy(*_PURCHASE_KEY).agg(F.max("score").alias("score"))
    ranked = top_per_group(
        deduplicated, ["customer_id"], [desc("score"), "product_id"], top_k
    )
    return ranked.select("customer_id", "position", "product_id", "score")


def compute_hit_rates(
    recs_by_method: dict[str, DataFrame], holdout: DataFrame
) -> DataFrame:
    """Compute, per method, the share of its holdout customers who bought a recommended product."""
    recs = union_by_name(
        df.withColumn("method", lit(name)) for name, df in recs_by_method.items()
    )
    return (
        recs.join(holdout.select("customer_id").distinct(), "customer_id", "left_semi")
        .join(holdout.distinct().withColumn("is_hit", lit(True)), _PURCHASE_KEY, "left")
        .groupBy("method", "customer_id")
        .agg(bool_or("is_hit").alias("is_hit"))
        .groupBy("method")
        .agg(F.count("*").alias("customers"), F.count("is_hit").alias("hits"))
        .withColumn("hit_rate", col("hits") / col("customers"))
    )


def product_recommendations(
    spark: SparkSession, source: str, output: str | None = None, count: int = 5
) -> DataFrame:
    """Recommend products each customer has not bought, based on similar customers' purchases.

    The last 90 days are held out from training. ``recommendation_hit_rates`` compares the model's
    holdout hit rate with that of a popularity baseline.
    """
    star = Star.at(spark, source)
    lake = Lake.for_output(spark, output, "product_recommendations")
    facts = star.facts_with(star.day(), having=_PURCHASE_KEY)
    last_day = facts.agg(unix_date(F.max("full_date"))).first()[0] or 0
    is_held_out = unix_date("full_date") > last_day - HOLDOUT_DAYS

    candidates = materialise(
        generate_candidates(facts.filter(~is_held_out).select(*_PURCHASE_KEY), count)
    )
    recs = lake.replace("recommendations", select_top_candidates(candidates, count))
    recs_by_method = {
        "model": recs,
        "most_bought": select_top_candidates(candidates.filter("is_general"), count),
    }
    holdout = facts.filter(is_held_out).select(*_PURCHASE_KEY)
    lake.replace("recommendation_hit_rates", compute_hit_rates(recs_by_method, holdout))
    return recs


def _propagate_cluster_labels(
    purchases: DataFrame, num_purchases: int, node_col: str, neighbours: DataFrame
) -> DataFrame:
    """Assign each ``node_col`` node to the neighbouring cluster with the highest modularity gain."""
    volumes = neighbours.groupBy("taste").agg(F.sum("degree").alias("volume"))
    neighbour_clusters = join_lookup(neighbours.drop("degree"), volumes, ["taste"])
    edge_counts = (
        join_lookup(purchases, neighbour_clusters, neighbours.columns[:1])
        .groupBy(node_col, col(f"{node_col}_degree").alias("degree"), "taste", "volume")
        .count()
    )
    modularity_gain = col("count") - col("degree") * (
        col("volume") / max(num_purchases, 1)
    )
    best_label = F.max(struct(modularity_gain, "taste"))["taste"].alias("taste")
    return materialise(edge_counts.groupBy(node_col, "degree").agg(best_label))


def _generate_candidate_ranks(customers: DataFrame, top_k: int) -> DataFrame:
    """Generate the ranks to look up for each customer, repartitioned in blocks to limit skew."""
    blocks = customers.selectExpr(
        "customer_id",
        f"degree + {top_k} AS depth",
        "explode(array(taste, NULL)) AS taste",
    ).selectExpr("*", f"explode(sequence(1L, depth, {RANKS_PER_BLOCK})) AS first")
    rank_expr = f"explode(sequence(first, least(first + {RANKS_PER_BLOCK - 1}, depth))) AS place"
    repartitioned = blocks.repartition("customer_id", "first")
    return materialise(repartitioned.selectExpr("customer_id", "taste", rank_expr))
