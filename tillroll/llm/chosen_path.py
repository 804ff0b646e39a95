"""Candidate generation for set similarity joins using the Chosen Path algorithm.

All sets start in one bucket. Each bucket samples a few MinHash sketch positions and, for each
position, assigns its sets to child buckets by their token there. With 1 / threshold positions on
average, two similar sets are expected to share one child bucket, while dissimilar sets separate
quickly. Small buckets are compared by brute force, as are buckets too dense to shrink by splitting
(Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join", 2018).

A single run can miss a similar pair, and the probability grows with recursion depth. Runs are
therefore repeated until the target recall is met at the maximum depth reached.
"""

import math
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    explode,
    expr,
    floor,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    substr,
    xxhash64,
)

from tillroll.llm.batches import flatten_bytes, map_batches
from tillroll.llm.corpus import materialise_and_clean_shuffle, deterministic_uniform
from tillroll.llm.shingles import SKETCH_SIZE, cluster_by_sketch
from tillroll.operators.lookup import join_lookup
from tillroll.workspace import materialise, materialise_with_metrics

# Number of full tokens retained for the first split; a sketch stores only one byte per token.
MAX_MATCHED_TOKENS = 24
PLANNED_DEPTH = 4
# A bucket is dense if the mean similarity of its sets reaches this fraction of the threshold.
DENSITY_THRESHOLD = 0.6
DENSITY_SAMPLE_SIZE = 24


class ChosenPathConfig(NamedTuple):
    """Chosen Path settings and derived parameters for a pair at the similarity threshold."""

    threshold: float
    recall: float
    bucket_limit: int

    def runs_for(self, depth: int) -> int:
        """Return the number of runs needed to keep the miss rate within ``(1 - recall) / 2``."""
        match_counts = np.arange(self.least_agreement(), SKETCH_SIZE + 1)
        similarity = match_counts / SKETCH_SIZE
        survival = 1.0
        min_branches, extra_branch_prob = divmod(1 / self.threshold, 1)
        for _ in range(depth - 1):
            survival = 1 - (1 - similarity * survival) ** min_branches * (
                1 - extra_branch_prob * similarity * survival
            )
        pmf = self._agreement_odds()[match_counts]
        miss_prob = 1 - similarity * survival
        return next(
            runs for runs in count(1) if pmf @ miss_prob**runs <= (1 - self.recall) / 2
        )

    def least_agreement(self) -> int:
        """Return the minimum matching sketch positions, using the other half of the miss budget."""
        return max(
            int(self._agreement_odds().cumsum().searchsorted((1 - self.recall) / 2)), 1
        )

    def _agreement_odds(self) -> np.ndarray:
        match_counts = np.arange(SKETCH_SIZE + 1)
        coefficients = np.array(
            [math.comb(SKETCH_SIZE, k) for k in match_counts], float
        )
        return (
            coefficients
            * self.threshold**match_counts
            * (1 - self.threshold) ** match_counts[::-1]
        )


def find_candidate_groups(sets: DataFrame, paths: ChosenPathConfig) -> DataFrame:
    """Return groups to compare exactly, as ``doc_id`` and ``lead`` (the group's minimum id).

    ``sets`` is a materialised table of ``doc_id``, ``tokens`` and ``sketch``. Two similar sets
    share a group with probability at least ``paths.recall``. A set may belong to several groups.
    """
    small_dfs = []
    dense_dfs = []
    pending_df = sets
    completed_runs = 0
    covered_depth = PLANNED_DEPTH
    while (required_runs := paths.runs_for(covered_depth)) > completed_runs:
        levels = list(
            _descend(
                _assign_initial_buckets(
                    pending_df, range(completed_runs, required_runs)
                ),
                paths,
            )
        )
        small_dfs += [level.small for level in levels]
        dense_dfs += [level.dense for level in levels if level.dense]
        if len(levels) > covered_depth:
            # A pair needs more runs only if both of its sets recursed beyond the covered depth.
            deep_df = sets.join(
                levels[covered_depth].members.select("doc_id"), "doc_id", "left_semi"
            )
            pending_df = materialise(deep_df)
            covered_depth = len(levels)
        completed_runs = required_runs
    groups_df = _compare_sketches(
        reduce(DataFrame.union, small_dfs), sets, paths.least_agreement()
    )
    return materialise_and_clean_shuffle(
        reduce(DataFrame.union, dense_dfs, groups_df).distinct()
    )


class _RecursionLevel(NamedTuple):
    """All bucket members, the small-bucket members and the dense groups at one recursion depth."""

    members: DataFrame
    small: DataFrame
    dense: DataFrame | None


def _assign_initial_buckets(sets: DataFrame, runs: range) -> DataFrame:
    buckets = ", ".join(
        f"xxhash64({run}, tokens[{run % MAX_MATCHED_TOKENS}])" for run in runs
    )
    return sets.selectExpr(f"explode(array({buckets})) AS bucket", "doc_id", "sketch")


def _descend(members: DataFrame, paths: ChosenPathConfig) -> Iterator[_RecursionLevel]:
    while True:
        sizes_df = members.groupBy("bucket").agg(
            F.count("*").alias("size"), F.min("doc_id").alias("lead")
        )
        large_buckets_df, metrics = materialise_with_metrics(
            sizes_df.filter(col("size") > paths.bucket_limit), buckets=F.count("*")
        )
        if not metrics["buckets"]:
            yield _RecursionLevel(members, members, None)
            return
        large_buckets_df, metrics = materialise_with_metrics(
            _flag_dense_buckets(members, large_buckets_df, paths),
            to_split=count_if(~col("dense")),
        )
        large_members_df = join_lookup(
            members, large_buckets_df, ["bucket"], "inner", spread_by="doc_id"
        )
        small_members_df = join_lookup(
            members, large_buckets_df, ["bucket"], "left_anti", spread_by="doc_id"
        )
        yield _RecursionLevel(
            members,
            small_members_df,
            large_members_df.filter("dense").select("doc_id", "lead"),
        )
        if not metrics["to_split"]:
            return
        members = materialise(
            _split_buckets(large_members_df.filter("NOT dense"), paths)
        )


def _flag_dense_buckets(
    members: DataFrame, large_buckets_df: DataFrame, paths: ChosenPathConfig
) -> DataFrame:
    """Flag the large buckets that are dense, based on the sketch similarity of sampled pairs."""
    sample_key = deterministic_uniform("bucket", "doc_id")
    mean_matches_sql = f"""aggregate(
        zip_with(drawn.sketch, slice(drawn.sketch, 2, size(drawn)), (one, other) -> size(filter(
            sequence(1, {SKETCH_SIZE}), at -> substr(one, at, 1) = substr(other, at, 1)))),
        0, (total, agreeing) -> total + agreeing) / greatest(size(drawn) - 1, 1)"""
    return (
        join_lookup(members, large_buckets_df, ["bucket"], "inner", spread_by="doc_id")
        .filter(
            (sample_key * col("size") < DENSITY_SAMPLE_SIZE) | expr("doc_id = lead")
        )
        .groupBy("bucket", "lead")
        .agg(sort_array(collect_list(struct(sample_key, "sketch"))).alias("drawn"))
        .withColumn(
            "dense",
            expr(mean_matches_sql) >= DENSITY_THRESHOLD * paths.threshold * SKETCH_SIZE,
        )
        .drop("drawn")
    )


def _split_buckets(members: DataFrame, paths: ChosenPathConfig) -> DataFrame:
    num_branches = floor(1 / paths.threshold + deterministic_uniform("bucket")).cast(
        "int"
    )
    position = pmod(F.hash("bucket", "branch"), lit(SKETCH_SIZE)) + 1
    child_bucket = xxhash64("bucket", "branch", substr("sketch", position, lit(1)))
    branched_df = members.withColumn("branch", explode(sequence(lit(1), num_branches)))
    return branched_df.select(child_bucket.alias("bucket"), "doc_id", "sketch")


def _compare_sketches(
    members: DataFrame, sets: DataFrame, min_matches: int
) -> DataFrame:
    """Compare sketches pairwise in each small bucket and return connected components as groups."""

    def cluster_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _align_batches_to_buckets(batches):
            sketches = flatten_bytes(batch["sketch"])[0].reshape(-1, SKETCH_SIZE)
            roots = cluster_by_sketch(batch["bucket"].to_numpy(), sketches, min_matches)
            rows = np.flatnonzero(np.bincount(roots)[roots] > 1)
            doc_ids = batch["doc_id"]
            yield pa.record_batch(
                {"doc_id": doc_ids.take(rows), "lead": doc_ids.take(roots[rows])}
            )

    # Most sets are in singleton buckets, so filter those out before joining the sketches.
    sorted_df = (
        members.select(
            "bucket", "doc_id", expr("count(*) OVER (PARTITION BY bucket) AS size")
        )
        .filter("size > 1")
        .join(sets.select("doc_id", "sketch"), "doc_id")
        .repartition("bucket")
        .sortWithinPartitions("bucket", "doc_id")
    )
    return map_batches(sorted_df, cluster_batches, "doc_id long, lead long")


def _align_batches_to_buckets(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that no bucket spans two batches."""
    carryover = []
    for batch in batches:
        rows = pa.concat_batches([*carryover, batch])
        buckets = rows["bucket"].to_numpy()
        last_bucket_start = buckets.searchsorted(buckets[-1])
        yield rows[:last_bucket_start]
        carryover = [rows[last_bucket_start:]]
    yield from carryover
