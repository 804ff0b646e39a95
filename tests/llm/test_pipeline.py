"""Test the five pipeline stages end to end, each on the full output of the previous one."""

from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from tests.llm.support import edge_case_rows, documents, read_parquet_rows
from tests.support import collect_sorted_rows
from tillroll.llm import queries
from tillroll.llm.byte_network import ByteNetwork
from tillroll.workspace import materialise, get_checkpoint_dir


def ids_after_each_stage(spark, docs, sf_dir: str) -> list[Counter]:
    id_counts, input_dtypes = [], docs.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialise(stage(spark, docs, sf_dir))
        id_counts.append(
            Counter(doc_id for doc_id, in collect_sorted_rows(docs.select("doc_id")))
        )
    return id_counts


def test_stages_drop_low_quality_duplicate_and_contaminated_documents(
    spark, sample_tables
):
    texts = {row["doc_id"]: row["text"] for row in read_parquet_rows(sample_tables)}
    labels = read_parquet_rows(sample_tables, "labels")
    high_quality_text = max(
        (texts[row["doc_id"]] for row in labels if row["quality"]), key=len
    )
    benchmark_text = read_parquet_rows(sample_tables, "benchmark")[0]["text"]
    clean_text, low_quality_text = high_quality_text[:2_000], "and### of%%% " * 99
    input_texts = [
        clean_text,
        clean_text,
        f"{clean_text} more",
        f"{high_quality_text[3_000:3_300]} {benchmark_text}",
        low_quality_text,
    ]
    docs = documents(
        spark, [(doc_id, text, "en", "web") for doc_id, text in enumerate(input_texts)]
    )
    filtered, deduplicated, decontaminated, mixed, written = ids_after_each_stage(
        spark, docs, sample_tables
    )
    assert [*map(sorted, (filtered, deduplicated, decontaminated))] == [
        [0, 1, 2, 3],
        [0, 3],
        [0],
    ]
    assert mixed == written and mixed[0] in (1, 2)


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["awkward", "none"])
def test_edge_case_rows_pass_through_all_stages(spark, tiny_tables, monkeypatch, rows):
    monkeypatch.setattr(queries, "quality_model", lambda *_: ByteNetwork(prior=0.9))
    filtered, deduplicated, decontaminated, mixed, written = ids_after_each_stage(
        spark, documents(spark, rows), tiny_tables
    )
    assert filtered == Counter(row[0] for row in rows)
    assert deduplicated == decontaminated == Counter(set(filtered))
    assert mixed == written and mixed <= deduplicated + deduplicated


def test_run_writes_contiguous_tokens_and_removes_intermediate_tables(
    spark, tiny_tables
):
    checkpoint_dir = Path(get_checkpoint_dir(spark))
    existing_paths = set(checkpoint_dir.iterdir())
    written = sorted(corpus_pipeline.run(spark, tiny_tables).collect())
    remaining_outputs = sorted(
        path.name.split("-")[1]
        for path in set(checkpoint_dir.iterdir()) - existing_paths
    )
    assert remaining_outputs == ["step", "tokens"]
    assert (
        100 < len({row.doc_id for row in written}) < len(read_parquet_rows(tiny_tables))
    )
    assert [row.start for row in written[1:]] == [
        row.start + row.n_tokens for row in written[:-1]
    ]
