"""Approximate nearest neighbour search by inner product, using a hierarchical k-means tree.

The tree is fitted on a bounded sample, and every vector is assigned to a leaf. Ground truth for a
sample of queries is computed by brute force, and the number of leaves probed per query is increased
until the target recall is reached. All queries are then routed to the leaves they probe.

Adjacent leaves are grouped into regions. To handle skew, a region's vectors are hash-partitioned by
``part`` and its queries by ``lane``. Each (part, lane) pair is searched separately, so large or
frequently probed leaves are distributed across tasks.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from tillroll.llm.batches import group_offsets, map_batches, slice_by_size
from tillroll.llm.corpus import repartition_if_small, deterministic_uniform
from tillroll.llm.kmeans_tree import KMeansTree
from tillroll.workspace import materialise, get_parallelism

VALUES_PER_BLOCK = 1 << 19
SCORES_PER_STEP = 1 << 19
NUM_CALIBRATION_QUERIES = 256
# Approximate minimum number of sampled rows per centroid, regardless of table size.
SAMPLED_ROWS_PER_LEAF = 8
PROBE_GROWTH_FACTOR = 1.1

_CANDIDATES_SCHEMA = "query_id long, vec_id long, score double"


class VectorIndex(NamedTuple):
    """A broadcast tree and a materialised table of all valid vectors with their assigned leaves."""

    tree: Broadcast
    vectors: DataFrame
    dimensions: int


class Calibration(NamedTuple):
    """The probe count per query, its measured recall, and the leaves each sampled query probed."""

    visits: int
    recall: float
    visited: np.ndarray


def build_index(
    embeddings: DataFrame,
    branching: int = 16,
    leaf_rows: int = 128,
    sample_values: int = 1 << 22,
    seed: int = 0,
) -> VectorIndex:
    """Build an index over ``vec_id`` and ``embedding``, using a k-means tree fitted on a sample.

    The sample holds at most ``sample_values`` vector components in total. Tree depth grows with the
    table so that each leaf covers about ``leaf_rows`` rows, as far as the sample size allows.

    Rows are excluded if the id or vector is null, or if the vector is all zeros, has a null or
    non-finite component, or does not have the most common length. Rows are deduplicated by id,
    keeping the minimum vector. Other columns are ignored.
    """
    spark = embeddings.sparkSession
    valid_vectors = repartition_if_small(embeddings).selectExpr(
        "CAST(vec_id AS long)", "CAST(embedding AS array<double>) AS vector"
    )
    valid_vectors = valid_vectors.filter(
        """vec_id IS NOT NULL AND exists(vector, x -> x <> 0)
        AND forall(vector, x -> abs(x) < double('inf'))"""
    )
    length_counts = valid_vectors.groupBy(F.size("vector").alias("length")).count()
    dimensions, n_vectors = length_counts.orderBy(desc("count"), "length").first() or (
        1,
        0,
    )
    valid_vectors = valid_vectors.filter(F.size("vector") == dimensions)
    sample = _sample_vectors(
        valid_vectors, n_vectors, max(sample_values // dimensions, 1), seed
    )
    sample_leaf_rows = max(
        leaf_rows * len(sample) // max(n_vectors, 1),
        min(leaf_rows, SAMPLED_ROWS_PER_LEAF),
    )
    tree = spark.sparkContext.broadcast(
        KMeansTree(_to_matrix(sample, dimensions), branching, sample_leaf_rows, seed)
    )

    def assign_leaves(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = tree.value.leaves_of(_to_matrix(batch, dimensions))
            yield batch.append_column("leaf", pa.array(leaves))

    deduplicated = valid_vectors.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    indexed = map_batches(
        deduplicated, assign_leaves, "vec_id long, vector array<double>, leaf int"
    )
    return VectorIndex(tree, materialise(indexed), dimensions)


def nearest_neighbours(
    index: VectorIndex, is_query: Column, k: int, recall: float = 0.95
) -> DataFrame:
    """Find ``k`` approximate nearest neighbours of each row whose ``vec_id`` matches ``is_query``.

    The result has ``query_id``, ``rank`` (starting at 1), ``vec_id`` and ``score`` (the exact inner
    product), with ties broken by the smaller id. ``leaf_visits`` and ``measured_recall`` report how
    the search was calibrated to reach the target ``recall``. Each query excludes itself and returns
    ``k`` rows, or all other rows if there are fewer. The result is empty if there are no queries.
    """
    queries = index.vectors.filter(is_query).select("vec_id", "vector")
    n_queries = queries.count()
    leaf_sizes = np.zeros(index.tree.value.leaves, np.int64)
    for leaf, size in index.vectors.groupBy("leaf").count().collect():
        leaf_sizes[leaf] = size
    calibration = calibrate(
        index,
        _sample_vectors(queries, n_queries, NUM_CALIBRATION_QUERIES, seed=1),
        k,
        recall,
    )
    return _keep_top_k(
        _search(index, queries, n_queries, leaf_sizes, calibration, k), k
    ).select(
        "query_id",
        "rank",
        "vec_id",
        "score",
        lit(calibration.visits).alias("leaf_visits"),
        lit(calibration.recall).alias("measured_recall"),
    )


def calibrate(
    index: VectorIndex, queries: pa.Table, k: int, recall: float
) -> Calibration:
    """Increase the probe count until mean recall minus two standard errors reaches ``recall``."""
    tree = index.tree.value
    dimensions = index.dimensions
    broadcast_queries = index.vectors.sparkSession.sparkContext.broadcast(queries)

    def brute_force_search(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        top_k = _TopKCandidates(broadcast_queries.value, dimensions, k)
        for batch in batches:
            all_query_indices = np.arange(len(broadcast_queries.value))
            top_k.meet(
                all_query_indices,
                batch["vec_id"].to_numpy(),
                _to_matrix(batch, dimensions),
            )
        yield top_k.result()

    ground_truth = _keep_top_k(
        map_batches(index.vectors, brute_force_search, _CANDIDATES_SCHEMA), k
    )
    neighbour_leaves = (
        index.vectors.join(broadcast(ground_truth), "vec_id")
        .select("query_id", "leaf")
        .toArrow()
    )
    probe_orders = np.array(
        [list(tree.best_bins(query)) for query in _to_matrix(queries, dimensions)], int
    )
    if not len(neighbour_leaves):
        return Calibration(1, 1.0, np.zeros((1, 1), int))
    query_indices = (
        queries["vec_id"]
        .to_numpy()
        .searchsorted(neighbour_leaves["query_id"].to_numpy())
    )
    probes_needed = (
        probe_orders.argsort(axis=1)[query_indices, neighbour_leaves["leaf"].to_numpy()]
        + 1
    )
    n_probes = 1
    while True:
        recalls = np.bincount(query_indices, probes_needed <= n_probes) / np.bincount(
            query_indices
        )
        if recalls.mean() - 2 * recalls.std() / len(recalls) ** 0.5 >= min(recall, 1):
            return Calibration(
                n_probes, float(recalls.mean()), probe_orders[:, :n_probes]
            )
        n_probes = min(math.ceil(n_probes * PROBE_GROWTH_FACTOR), tree.leaves)


class _TopKCandidates:
    """Track the running top ``k`` candidates for each query."""

    def __init__(self, queries: pa.Table, dimensions: int, k: int):
        self.k = k
        self.query_ids = queries["vec_id"].to_numpy()
        self.queries = _to_matrix(queries, dimensions)
        self.scores = np.full((len(queries), k), -np.inf)
        self.ids = np.zeros((len(queries), k), np.int64)

    def meet(
        self, query_indices: np.ndarray, ids: np.ndarray, vectors: np.ndarray
    ) -> None:
        """Score candidates against the queries at ``query_indices`` and update their top ``k``."""
        batch_size = max(SCORES_PER_STEP // max(len(query_indices), 1), self.k)
        for start in range(0, len(ids) if len(query_indices) else 0, batch_size):
            self._meet_some(
                query_indices,
                ids[start : start + batch_size],
                vectors[start : start + batch_size],
            )

    def result(self) -> pa.RecordBatch:
        is_filled = self.scores > -np.inf
        query_ids = self.query_ids[is_filled.nonzero()[0]]
        columns = {
            "query_id": query_ids,
            "vec_id": self.ids[is_filled],
            "score": self.scores[is_filled],
        }
        return pa.record_batch(columns)

    def _meet_some(
        self, query_indices: np.ndarray, ids: np.ndarray, vectors: np.ndarray
    ) -> None:
        # Matmul rounding varies with position even for equal vectors, so use it only to prefilter.
        queries = self.queries[query_indices]
        approx_scores = queries @ vectors.T
        approx_scores[self.query_ids[query_indices, None] == ids] = -np.inf
        cutoff = np.partition(
            np.hstack([approx_scores, self.scores[query_indices]]), -self.k
        )[:, -self.k]
        tolerance = 1e-12 * np.abs(queries).sum(axis=1) * np.abs(vectors).max()
        rows, columns = np.nonzero(
            (approx_scores >= (cutoff - tolerance)[:, None]) & (approx_scores > -np.inf)
        )
        sizes = np.full(len(rows), vectors.shape[1])
        exact_scores = [
            (queries[rows[chunk]] * vectors[columns[chunk]]).sum(axis=1)
            for chunk in slice_by_size(sizes, SCORES_PER_STEP)
        ]
        updated_queries = query_indices[np.unique(rows)]
        candidate_queries = np.append(
            updated_queries.repeat(self.k), query_indices[rows]
        )
        scores = np.concatenate([self.scores[updated_queries].ravel(), *exact_scores])
        candidate_ids = np.append(self.ids[updated_queries], ids[columns])
        order = np.lexsort((candidate_ids, -scores, candidate_queries))
        top_indices = order[
            group_offsets(candidate_queries[order])[:-1, None] + np.arange(self.k)
        ]
        self.scores[updated_queries], self.ids[updated_queries] = (
            scores[top_indices],
            candidate_ids[top_indices],
        )


def _search(
    index: VectorIndex,
    queries: DataFrame,
    n_queries: int,
    leaf_sizes: np.ndarray,
    calibration: Calibration,
    k: int,
) -> DataFrame:
    """Return each query's top ``k`` candidates from every partition of the regions it probes."""
    spark = queries.sparkSession
    tree = index.tree
    dimensions = index.dimensions
    block_rows = max(
        min(VALUES_PER_BLOCK // dimensions, leaf_sizes.sum() // get_parallelism(spark)),
        1,
    )
    regions = np.zeros(len(leaf_sizes), np.int64)
    for region, leaves in enumerate(slice_by_size(leaf_sizes, block_rows)):
        regions[leaves] = region
    probed_regions = np.concatenate(
        [np.unique(regions[leaves]) for leaves in calibration.visited]
    )
    queries_per_region = np.bincount(probed_regions, minlength=regions[-1] + 1)
    query_buckets = np.ceil(
        n_queries * (queries_per_region + 1) / len(calibration.visited) / block_rows
    ).astype(np.int64)
    vector_buckets = np.ceil(np.bincount(regions, leaf_sizes) / block_rows).astype(
        np.int64
    )
    layout = {"leaf": np.arange(len(regions)), "region": regions}
    layout |= {
        "parts": vector_buckets[regions].clip(1),
        "lanes": query_buckets[regions].clip(1),
    }
    n_probes = calibration.visits

    def broadcast_layout() -> DataFrame:
        return broadcast(spark.createDataFrame(pa.table(layout)))

    def route_queries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_size = max(
            VALUES_PER_BLOCK // (dimensions * min(n_probes, regions[-1] + 1)), 1
        )
        for batch in batches:
            for chunk in pa.table(batch).to_batches(batch_size):
                probe_orders = map(tree.value.best_bins, _to_matrix(chunk, dimensions))
                probe_leaves = [
                    _select_probe_leaves(order, n_probes, leaf_sizes, k)
                    for order in probe_orders
                ]
                yield _build_probe_rows(chunk, probe_leaves, regions)

    def search_cogroup(probes: pa.Table, indexed: pa.Table) -> pa.Table:
        return pa.table(_search_partition(probes, indexed, dimensions, k))

    def hash_to_bucket(count_column: str) -> Column:
        return pmod(xxhash64("vec_id"), count_column)

    def explode_buckets(count_column: str) -> Column:
        return explode(sequence(lit(0), col(count_column) - 1))

    probes = (
        map_batches(
            queries,
            route_queries,
            "vec_id long, vector array<double>, leaves array<long>",
        )
        .join(broadcast_layout(), col("leaves")[0] == col("leaf"))
        .select(
            "*",
            explode_buckets("parts").alias("part"),
            hash_to_bucket("lanes").alias("lane"),
        )
    )
    indexed = index.vectors.join(broadcast_layout(), "leaf").select(
        "*",
        hash_to_bucket("parts").alias("part"),
        explode_buckets("lanes").alias("lane"),
    )
    group_keys = ["region", "part", "lane"]
    return (
        probes.groupBy(*group_keys)
        .cogroup(indexed.groupBy(*group_keys))
        .applyInArrow(search_cogroup, _CANDIDATES_SCHEMA)
    )


def _select_probe_leaves(
    probe_order: Iterator[int], n_probes: int, leaf_sizes: np.ndarray, k: int
) -> list[int]:
    """Select the first ``n_probes`` leaves, adding more to cover ``k`` rows besides the query."""
    leaves = list(islice(probe_order, n_probes))
    while len(leaves) < len(leaf_sizes) and leaf_sizes[leaves].sum() <= k:
        leaves.append(next(probe_order))
    return sorted(leaves)


def _build_probe_rows(
    queries: pa.RecordBatch, probe_leaves: list[list], regions: np.ndarray
) -> pa.RecordBatch:
    """Build one row per query and region, listing the leaves to probe in that region."""
    leaves = np.concatenate(probe_leaves)
    query_indices = np.repeat(
        np.arange(len(probe_leaves)),
        [len(query_leaves) for query_leaves in probe_leaves],
    )
    offsets = group_offsets(query_indices * len(regions) + regions[leaves])
    leaf_lists = pa.ListArray.from_arrays(offsets, leaves)
    return queries.take(query_indices[offsets[:-1]]).append_column("leaves", leaf_lists)


def _search_partition(
    probes: pa.Table, indexed: pa.Table, dimensions: int, k: int
) -> pa.RecordBatch:
    top_k = _TopKCandidates(probes, dimensions, k)
    indexed = indexed.sort_by("leaf")
    leaves = indexed["leaf"].to_numpy()
    ids = indexed["vec_id"].to_numpy()
    vectors = _to_matrix(indexed, dimensions)
    leaf_lists = probes["leaves"].combine_chunks()
    order = np.argsort(leaf_lists.flatten().to_numpy(), kind="stable")
    probe_leaves = leaf_lists.flatten().to_numpy()[order]
    query_indices = leaf_lists.value_parent_indices().to_numpy()[order]
    for start, stop in pairwise(group_offsets(leaves)):
        query_start, query_stop = probe_leaves.searchsorted(
            [leaves[start], leaves[start] + 1]
        )
        top_k.meet(
            query_indices[query_start:query_stop], ids[start:stop], vectors[start:stop]
        )
    return top_k.result()


def _keep_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return candidates.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= k
    )


def _sample_vectors(
    vectors: DataFrame, n_vectors: int, limit: int, seed: int
) -> pa.Table:
    """Deterministically sample up to ``limit`` of the ``n_vectors`` rows, sorted by id."""
    sample_key = deterministic_uniform("vec_id", lit(seed))
    oversampled = vectors.filter(sample_key * n_vectors < 2 * limit + 20)
    return (
        oversampled.orderBy(sample_key, "vector")
        .limit(limit)
        .toArrow()
        .sort_by("vec_id")
    )


def _to_matrix(rows: pa.Table | pa.RecordBatch, dimensions: int) -> np.ndarray:
    return (
        pa.table(rows)["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, dimensions)
    )
