"""Test source mixing against hand-computed targets."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from tests.llm.support import edge_case_rows, documents, skewed_documents
from tests.support import collect_sorted_rows
from tillroll.llm import queries
from tillroll.llm.mixing import (
    mix_documents,
    plan_mix,
    weights_by_name,
    round_robin_weights,
)


def documents_with_sizes(spark, sizes_by_source: dict[str | None, list[int]]):
    rows = [
        ("w " * size, None, source)
        for source, sizes in sizes_by_source.items()
        for size in sizes
    ]
    return documents(spark, [(doc_id, *row) for doc_id, row in enumerate(rows)])


def test_redistributes_excess_from_capped_sources(spark):
    # Z, a, é and null get round-robin weights 5, 2, 1, 5 for a budget of 1,500 words. Z is capped
    # at 100, then a at 300; the last two split the remaining 1,100.
    docs = documents_with_sizes(spark, {None: [500], "é": [300], "a": [150], "Z": [50]})
    plan_df = plan_mix(docs, round_robin_weights([5, 2, 1]), volume=1.5, max_copies=2)
    expected_targets = {"Z": 100, "a": 300, "é": 1_100 / 6, None: 5_500 / 6}
    assert dict(plan_df.select("source", "target").collect()) == pytest.approx(
        expected_targets
    )


def test_each_source_is_within_one_document_of_target(spark, as_if_large):
    docs = documents_with_sizes(
        spark, {"hot": [*range(60)] * 9, "rare": [*range(60)] * 2, "unwanted": [9]}
    )
    weights = weights_by_name({"hot": 1, "rare": 1})
    plan_df = plan_mix(docs, weights, max_copies=3)
    source_stats_df = plan_df.groupBy("source", "target").agg(
        expr("sum(size * copies)"), F.min("copies"), F.max("copies")
    )
    source_stats = collect_sorted_rows(source_stats_df)
    assert all(
        abs(sampled_words - target) < 60
        for _, target, sampled_words, _, _ in source_stats
    )
    assert [row[3:] for row in source_stats] == [(0, 1), (2, 3), (0, 0)]
    assert collect_sorted_rows(
        plan_mix(docs.repartition(5), weights, max_copies=3)
    ) == collect_sorted_rows(plan_df)


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["awkward", "none"])
def test_emits_edge_case_rows_unchanged_with_planned_counts(spark, rows):
    docs = documents(spark, rows)
    planned_counts = Counter()
    for row in plan_mix(docs, **queries.MIX_OPTIONS).collect():
        planned_counts[row.doc_id] += row.copies
    mixed_rows = collect_sorted_rows(mix_documents(docs, **queries.MIX_OPTIONS))
    assert Counter(row[0] for row in mixed_rows) == planned_counts
    assert set(mixed_rows) <= set(collect_sorted_rows(docs))


@pytest.mark.parametrize("crowd_id", [0, None])
def test_spreads_hot_key_across_partitions(spark, as_if_large, crowd_id):
    mixed_df = mix_documents(
        skewed_documents(spark, 2_400, crowd_id), **queries.MIX_OPTIONS
    )
    rows = mixed_df.select("doc_id", spark_partition_id()).collect()
    copies = Counter(doc_id for doc_id, _ in rows)
    assert copies.pop(crowd_id) == 1_800
    assert Counter(copies.values()) == {1: 600, 2: 600}
    hot_rows_per_partition = Counter(
        partition_id for doc_id, partition_id in rows if doc_id == crowd_id
    )
    assert max(hot_rows_per_partition.values()) < 1_800 / 3


def test_source_mix_query_allocates_150_percent_of_words_without_python_udfs(
    spark, tiny_tables, capsys
):
    mix_df = queries.source_mix(spark, tiny_tables)
    rows = mix_df.collect()
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(row.size for row in rows))
    assert all(row.taken <= 2 * row.size for row in rows)
    mix_df.explain()
    assert "Python" not in capsys.readouterr().out
