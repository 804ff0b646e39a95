"""Find and remove near-duplicate documents with a similarity join on word shingles.

Identical shingle sets are deduplicated first. The Chosen Path recursion then generates candidate
groups of potentially similar sets (see ``chosen_path``), which are verified by exact comparison.

Sets that share groups are assigned to one cluster (the ``home`` column), which is split into blocks
of bounded size. A pair of blocks is compared in one task if their sets have a group in common. Each
candidate pair is therefore compared exactly once, however many runs found it, and very large groups
are distributed across tasks. Tasks emit one row per set rather than one per pair.

Jaccard distance satisfies the triangle inequality, so all sets within half the maximum distance of
their cluster's centre (its first set) match each other. They are counted instead of compared, so a
large cluster of nearly identical documents takes linear time.
"""

import math
from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    flatten,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)
from xxhash import xxh3_128_digest

from tillroll.llm.batches import flatten_bytes, map_batches, map_column
from tillroll.llm.chosen_path import (
    MAX_MATCHED_TOKENS,
    ChosenPathConfig,
    find_candidate_groups,
)
from tillroll.llm.corpus import (
    materialise_and_clean_shuffle,
    repartition_if_small,
    materialise_result,
    text_or_empty,
)
from tillroll.llm.id_filter import bloom_filter_predicate
from tillroll.llm.shingles import (
    find_exact_links,
    merge_groups,
    minhash_signature,
    shingle_set,
    jaccard_similarity,
)
from tillroll.operators.components import connected_components
from tillroll.operators.lookup import join_lookup

BYTES_PER_STEP = 1 << 20
# Added to each set's shingle count when sizing blocks, to limit the number of sets per block.
SET_OVERHEAD = 512
MIN_SETS_PER_BLOCK = 96

_LINKS_SCHEMA = pa.schema(dict.fromkeys(["doc_id", "first", "links"], pa.int64()))


def similarity_join(
    documents: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    recall: float = 0.9999,
    bucket_limit: int = 1024,
    block_shingles: int = 1 << 20,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Texts are split on ASCII whitespace, with A-Z lower-cased. A shingle is ``shingle_words``
    consecutive words, or the entire text if it is shorter. Every link is verified on the full sets.
    A pair at the threshold is found with probability ``recall``, and more similar pairs with higher
    probability. Buckets are split down to ``bucket_limit`` sets, and ``block_shingles`` limits the
    size of each task.

    Returns one row per document with ``doc_id``, ``class_id`` (the minimum id in its connected
    component), ``copy_of`` (the minimum id with an identical set) and ``n_links`` (links to other
    documents, including exact duplicates). Texts that are null or have no words match nothing. Rows
    are deduplicated by id, keeping one of their texts, and rows with a null id are excluded. Other
    columns are ignored, and empty input returns no rows.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("the threshold must lie in (0, 1] and the recall in (0, 1)")
    texts = (
        repartition_if_small(documents)
        .filter("doc_id IS NOT NULL")
        .select(
            col("doc_id").cast("long"),
            _text_hash().alias("text_hash"),
            text_or_empty().cast("binary").alias("text"),
        )
    )
    sketches = materialise_and_clean_shuffle(
        _deduplicate_by_id(_compute_sketches(texts, shingle_words))
    )
    representatives = (
        sketches.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
    )
    sets = materialise_and_clean_shuffle(
        representatives.join(sketches.drop("digest"), "doc_id")
    )

    groups = find_candidate_groups(
        sets, ChosenPathConfig(threshold, recall, bucket_limit)
    )
    candidates = materialise_and_clean_shuffle(
        _fetch_candidates(texts, groups, sets, shingle_words)
    )
    exact_threshold = Fraction(str(threshold)).limit_denominator(1_000_000)
    clustered = materialise_and_clean_shuffle(
        _flag_close_candidates(candidates, exact_threshold)
    )
    comparison_plan = materialise_and_clean_shuffle(
        _plan_block_comparisons(groups, clustered, block_shingles)
    )
    inferred_links = comparison_plan.filter("block.home.close AND links > 0").select(
        "doc_id", "first", "links"
    )
    links = materialise_and_clean_shuffle(
        _compare(candidates, comparison_plan, exact_threshold)
    ).union(inferred_links)

    components = connected_components(links.select("doc_id", "first")).toDF(
        "doc_id", "root"
    )
    link_counts = links.groupBy("doc_id").agg(F.sum("links").alias("links"))
    set_results = (
        sets.join(components, "doc_id", "left")
        .join(link_counts, "doc_id", "left")
        .selectExpr(
            "digest",
            "root",
            "doc_id AS first",
            "copies - 1 + coalesce(links, 0) AS links",
        )
    )
    return join_lookup(
        sketches.select("doc_id", "digest"), set_results, ["digest"]
    ).selectExpr(
        "doc_id",
        "coalesce(root, first, doc_id) AS class_id",
        "coalesce(first, doc_id) AS copy_of",
        "coalesce(links, 0) AS n_links",
    )


def drop_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Keep one row per ``similarity_join`` class, choosing the minimum id.

    All columns are preserved. Rows with a null id are always kept.
    """
    representative_ids = materialise_result(
        _get_representative_ids, documents, **options
    )
    rows = documents.select(
        struct("*").alias("row"), "doc_id", _text_hash().alias("text_hash")
    )
    # Each task deduplicates by id before the shuffle, and the join reuses that shuffle.
    deduplicated = _deduplicate_by_id(rows.filter("doc_id IS NOT NULL"))
    return (
        deduplicated.join(representative_ids, "doc_id")
        .select("row.*")
        .union(documents.filter("doc_id IS NULL"))
    )


def _get_representative_ids(documents: DataFrame, **options) -> DataFrame:
    return (
        similarity_join(documents, **options)
        .filter("doc_id = class_id")
        .select("doc_id")
    )


def _text_hash() -> Column:
    return xxhash64(text_or_empty())


def _deduplicate_by_id(rows: DataFrame) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("text_hash"))
    return rows.withColumn("place", row_number).filter("place = 1").drop("place")


def _compute_sketches(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Compute each text's shingle count, shingle set digest, and MinHash tokens and sketch."""

    def sketch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, signatures = [], [], []
            for text in batch["text"]:
                shingles = shingle_set(text.as_py(), shingle_words)
                sizes.append(len(shingles))
                digests.append(xxh3_128_digest(shingles) if len(shingles) else None)
                signatures.append(minhash_signature(shingles).view(np.int64))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text_hash": batch["text_hash"],
                    "size": sizes,
                    "digest": pa.array(digests, pa.binary()),
                    "tokens": [
                        signature[:MAX_MATCHED_TOKENS] for signature in signatures
                    ],
                    "sketch": [
                        (signature >> 24).astype(np.uint8).tobytes()
                        for signature in signatures
                    ],
                }
            )

    sketch_fields = "size long, digest binary, tokens array<long>, sketch binary"
    return map_batches(
        texts, sketch_batches, f"doc_id long, text_hash long, {sketch_fields}"
    )


def _fetch_candidates(
    texts: DataFrame, groups: DataFrame, sets: DataFrame, shingle_words: int
) -> DataFrame:
    """Return the ``shingles`` and cluster id (``home``) of each set in a candidate group.

    The cluster id is found by following the minimum group ``lead`` for two hops.
    """

    def compute_shingles(batch_texts: pa.Array) -> pa.Array:
        serialised_sets = [
            shingle_set(text.as_py(), shingle_words).tobytes() for text in batch_texts
        ]
        return pa.array(serialised_sets, pa.binary())

    min_leads = groups.groupBy("doc_id").agg(F.min("lead").alias("lead"))
    assignments = join_lookup(
        min_leads, min_leads.toDF("lead", "home"), ["lead"], "inner"
    ).join(sets, "doc_id")
    shingles = map_column(
        texts.sparkSession, compute_shingles, [col("text")], "binary", BYTES_PER_STEP
    )
    return (
        _deduplicate_by_id(texts.filter(bloom_filter_predicate(groups)))
        .join(assignments, "doc_id")
        .select("doc_id", "size", "copies", "home", shingles.alias("shingles"))
    )


def _flag_close_candidates(candidates: DataFrame, threshold: Fraction) -> DataFrame:
    """Split each cluster in two by flagging the sets that are ``close`` to its centre."""

    def are_close(sets: pa.Array, centres: pa.Array) -> pa.Array:
        pairs = zip(sets.to_pylist(), centres.to_pylist())
        return pa.array(
            [
                2 * jaccard_similarity(shingles, centre) >= 1 + threshold
                for shingles, centre in pairs
            ]
        )

    input_columns = [col("shingles"), col("centre")]
    is_close = map_column(
        candidates.sparkSession, are_close, input_columns, "boolean", BYTES_PER_STEP
    )
    centres = candidates.filter("doc_id = home").select(
        "home", col("shingles").alias("centre")
    )
    cluster_key = struct(col("home").alias("id"), is_close.alias("close")).alias("home")
    with_centres = join_lookup(candidates, centres, ["home"], spread_by="doc_id")
    return with_centres.select("doc_id", "size", "copies", cluster_key)


def _plan_block_comparisons(
    groups: DataFrame, clustered: DataFrame, block_shingles: int
) -> DataFrame:
    """Assign each candidate set a ``block`` and list the clusters (``homes``) to compare it with.

    For clusters of close sets, ``first`` and ``links`` hold the cluster's minimum id and the set's
    link count within the cluster.
    """
    # Use enough blocks to bound their size and, for large clusters, give every task a block pair.
    n_partitions = int(groups.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks_for_size = ceil(F.sum(col("size") + SET_OVERHEAD) / block_shingles)
    blocks_for_parallelism = least(
        ceil(count("*") / MIN_SETS_PER_BLOCK), lit(math.isqrt(2 * n_partitions))
    )
    n_blocks = least(
        greatest(blocks_for_size, blocks_for_parallelism), count("*")
    ).alias("blocks")
    cluster_stats = clustered.groupBy("home").agg(
        n_blocks, F.min("doc_id").alias("first"), F.sum("copies").alias("documents")
    )
    with_stats = join_lookup(
        clustered, materialise_and_clean_shuffle(cluster_stats), ["home"], "inner"
    )
    clusters_by_group = (
        groups.join(with_stats, "doc_id")
        .groupBy("lead")
        .agg(collect_set(struct("home", "blocks")).alias("homes"))
    )
    return (
        join_lookup(groups, clusters_by_group, ["lead"], "inner")
        .groupBy("doc_id")
        .agg(array_distinct(flatten(collect_list("homes"))).alias("homes"))
        .join(with_stats, "doc_id")
        .selectExpr(
            "doc_id",
            "copies",
            "first",
            "documents - copies AS links",
            "named_struct('home', home, 'part', pmod(xxhash64(doc_id), blocks)) AS block",
            "homes",
        )
    )


def _compare(
    candidates: DataFrame, meetings: DataFrame, threshold: Fraction
) -> DataFrame:
    """Run the block comparisons planned in ``meetings``.

    Returns one row per block pair and matched set, with its link count (``links``) and the
    representative of its connected component (``first``) within that block pair.
    """

    def compare_block_pair(block_pair: tuple, rows: pa.Table) -> pa.Table:
        low, high = block_pair
        if low != high and len(rows["in_high"].unique()) < 2:
            return _LINKS_SCHEMA.empty_table()
        return _compare_blocks(rows, threshold)

    other_blocks = """explode(flatten(transform(
        filter(homes, other -> other.home <> block.home OR NOT other.home.close),
        other -> transform(
            sequence(0L, other.blocks - 1), part -> named_struct('home', other.home, 'part', part))
    )))"""
    return (
        meetings.filter("size(homes) > 1 OR NOT block.home.close")
        .join(candidates.select("doc_id", "shingles"), "doc_id")
        .select(
            "doc_id", "copies", "block", "shingles", expr(other_blocks).alias("other")
        )
        .selectExpr(
            "least(block, other) AS low",
            "greatest(block, other) AS high",
            "block > other AS in_high",
            "doc_id",
            "copies",
            "shingles",
        )
        .groupBy("low", "high")
        .applyInArrow(compare_block_pair, "doc_id long, first long, links long")
    )


def _compare_blocks(rows: pa.Table, threshold: Fraction) -> pa.Table:
    """Compare sets pairwise across two blocks, or within a single block."""
    in_high = rows["in_high"].to_numpy()
    order = np.lexsort((rows["doc_id"].to_numpy(), in_high))
    ids = rows["doc_id"].to_numpy()[order]
    copies = rows["copies"].to_numpy()[order]
    data, offsets = flatten_bytes(rows["shingles"].take(order).combine_chunks())
    n_left = len(order) - in_high[order].sum()
    adjacency = find_exact_links(
        data.view(np.uint64), np.diff(offsets) // 8, n_left, threshold
    )

    column_offset = len(ids) - adjacency.shape[1]
    link_counts = np.zeros(len(ids), np.int64)
    roots = np.arange(len(ids))
    for start in range(0, n_left, MIN_SETS_PER_BLOCK):
        left_indices, right_indices = adjacency[
            start : start + MIN_SETS_PER_BLOCK
        ].nonzero()
        left_indices = left_indices + start
        right_indices = right_indices + column_offset
        np.add.at(link_counts, left_indices, copies[right_indices])
        np.add.at(link_counts, right_indices, copies[left_indices])
        merge_groups(roots, left_indices, right_indices)
    has_links = link_counts > 0
    return pa.table(
        [ids[has_links], ids[roots[has_links]], link_counts[has_links]],
        schema=_LINKS_SCHEMA,
    )
