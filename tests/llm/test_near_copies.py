"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest

from tests.llm.support import (
    edge_case_rows,
    documents,
    documents_from_texts,
    random_text,
    read_parquet_rows,
    skewed_documents,
)
from tests.support import collect_sorted_rows
from tillroll.llm import chosen_path, near_copies, queries
from tillroll.llm.near_copies import drop_near_duplicates, similarity_join


def brute_force_similarity_join(texts: dict[int, str | None]) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }
    adjacency = {doc_id: [] for doc_id in texts}
    for left, right in combinations(texts, 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and 5 * overlap >= 4 * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            adjacency[left].append(right)
            adjacency[right].append(left)
    cluster_ids = {}
    for root in sorted(texts):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in cluster_ids:
                cluster_ids[node] = root
                stack += adjacency[node]
    return [
        (
            doc_id,
            cluster_ids[doc_id],
            min(n for n in [doc_id, *neighbours] if shingles[n] == shingles[doc_id]),
            len(neighbours),
        )
        for doc_id, neighbours in sorted(adjacency.items())
    ]


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def test_links_require_80_percent_similarity_and_clusters_are_transitive(spark):
    words = [f"w{i}" for i in range(200)]
    texts = [" ".join(words[: num_shingles + 4]) for num_shingles in (100, 80, 64, 51)]
    assert collect_sorted_rows(
        similarity_join(
            documents_from_texts(spark, [*texts, texts[0].upper(), "a b", "A\nb"])
        )
    ) == [
        (0, 0, 0, 2),
        (1, 0, 1, 3),
        (2, 0, 2, 1),
        (3, 3, 3, 0),
        (4, 0, 0, 2),
        (5, 5, 5, 1),
        (6, 5, 5, 1),
    ]


def test_splits_oversized_buckets_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(chosen_path, "PLANNED_DEPTH", 1)
    original_descend = chosen_path._descend
    descend_calls = []
    monkeypatch.setattr(
        chosen_path,
        "_descend",
        lambda *args: descend_calls.append(1) or original_descend(*args),
    )
    near_duplicates = [
        apply_random_edits(random_text(-1, 120), i, i % 4) for i in range(200)
    ]
    shared_prefix_texts = [
        f"{random_text(-2, 25)} {random_text(i // 2 + 9, 70)} {i}" for i in range(200)
    ]
    texts = random.Random(0).sample(near_duplicates + shared_prefix_texts, 400)
    result_df = similarity_join(
        documents_from_texts(spark, texts), bucket_limit=40, block_shingles=30_000
    )
    assert collect_sorted_rows(result_df) == brute_force_similarity_join(
        dict(enumerate(texts))
    )
    assert len(descend_calls) > 1


def test_pairing_with_empty_block_does_not_double_count_links(spark):
    texts = [apply_random_edits(random_text(-1, 200), seed, 2) for seed in range(24)]
    result_df = similarity_join(documents_from_texts(spark, texts), block_shingles=1)
    assert collect_sorted_rows(result_df) == brute_force_similarity_join(
        dict(enumerate(texts))
    )


def test_counts_links_in_dense_cluster_without_pairwise_comparison(spark, monkeypatch):
    original_compare = near_copies._compare
    compare_results = []
    monkeypatch.setattr(
        near_copies,
        "_compare",
        lambda *args: compare_results.append(original_compare(*args))
        or compare_results[0],
    )
    result_df = similarity_join(
        documents_from_texts(
            spark, [f"{random_text(0, 60)} {n % 2_000}" for n in range(3_000)]
        )
    )
    assert collect_sorted_rows(result_df.groupBy("class_id", "n_links").count()) == [
        (0, 2_999, 3_000)
    ]
    assert compare_results[0].isEmpty()


def test_run_count_increases_with_path_depth_and_recall():
    base_config, high_recall_config = (
        chosen_path.ChosenPathConfig(0.8, recall, 1) for recall in (0.9, 0.9999)
    )
    assert base_config.runs_for(1) == 2
    assert (
        base_config.runs_for(1)
        < base_config.runs_for(5)
        < high_recall_config.runs_for(5)
    )


def test_deduplicates_edge_case_rows_by_id_and_preserves_schema(spark):
    docs = documents(spark, edge_case_rows())
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert [row[0] for row in collect_sorted_rows(deduplicated_df)] == [
        None,
        -(2**63),
        1,
        2,
        3,
        4,
        5,
        6,
        7,
    ]


def test_empty_input_returns_no_rows_and_invalid_recall_raises(spark):
    assert similarity_join(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="recall"):
        similarity_join(documents(spark, []), recall=1)


def test_jaccard_join_query_matches_brute_force_on_sample_documents(
    spark, sample_tables
):
    texts = {row["doc_id"]: row["text"] for row in read_parquet_rows(sample_tables)}
    assert collect_sorted_rows(
        queries.jaccard_join(spark, sample_tables)
    ) == brute_force_similarity_join(texts)


def test_drops_duplicate_rows_before_shuffle(spark, as_if_large, capsys):
    deduplicated_df = drop_near_duplicates(skewed_documents(spark, 2_400, crowd_id=0))
    deduplicated_df.explain()
    last_limit_subplan = capsys.readouterr().out.split("WindowGroupLimit")[-1]
    assert "Partial" in last_limit_subplan and "Join" not in last_limit_subplan
    assert [row[0] for row in collect_sorted_rows(deduplicated_df)] == [
        0,
        *range(1, 2_400, 2),
    ]
