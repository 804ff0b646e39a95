"""Test the byte network's gradients against finite differences, and its held-out accuracy."""

import numpy as np
import pytest

from tests.llm.support import edge_case_rows, documents, random_text, read_parquet_rows
from tests.support import create_df, collect_sorted_rows
from tillroll.llm import queries
from tillroll.llm.byte_network import (
    CHUNK_SIZE,
    KERNEL_WIDTH,
    ByteNetwork,
    split_into_chunks,
)
from tillroll.llm.corpus import balanced_sample
from tillroll.llm.quality import fit_quality_model, filter_by_quality, score_quality

LABELS_SCHEMA = "doc_id long, quality int"


@pytest.mark.parametrize("size", [CHUNK_SIZE, CHUNK_SIZE + 1, 1_000])
def test_every_kernel_window_is_contained_in_a_chunk(size):
    text = np.random.default_rng(0).bytes(size)
    chunks = [bytes(chunk.tolist()) for chunk in split_into_chunks([text])[0]]
    assert all(
        any(text[i : i + KERNEL_WIDTH] in chunk for chunk in chunks)
        for i in range(size)
    )


def test_gradients_agree_with_finite_differences():
    rng = np.random.default_rng(0)
    model = ByteNetwork()
    model.weights = {
        name: rng.normal(0, 0.2, w.shape) for name, w in model.weights.items()
    }
    texts = [b"", rng.bytes(50), rng.bytes(700)]
    labels = np.array([0, 1, 0])

    def compute_loss() -> float:
        return -np.log(np.abs(1 - labels - model.probabilities(texts))).mean()

    for name, gradient in model.gradients(texts, labels).items():
        step = rng.normal(0, 1e-8, gradient.shape)
        loss_before = compute_loss()
        model.weights[name] += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        ), name


def test_predicts_labels_of_held_out_documents(spark, sample_tables):
    labels_by_id = {
        row["doc_id"]: row["quality"]
        for row in read_parquet_rows(sample_tables, "labels")
    }
    predictions = (
        queries.quality_scores(spark, sample_tables).filter("held_out").collect()
    )
    outcomes = [
        (labels_by_id[row.doc_id], row.predicted)
        for row in predictions
        if row.doc_id in labels_by_id
    ]
    assert np.mean([predicted for label, predicted in outcomes if label]) > 0.97
    assert np.mean([predicted for label, predicted in outcomes if not label]) < 0.25


def test_balanced_sample_respects_limits_and_includes_minority_class(spark):
    docs = documents(spark, [(doc_id, random_text(doc_id, 3)) for doc_id in range(600)])
    labels_df = docs.selectExpr("doc_id", "int(doc_id < 10) AS label")
    sample_df = balanced_sample(docs, labels_df, max_rows=60, max_bytes=10_000)
    assert collect_sorted_rows(sample_df.groupBy("label", "label_rows").count()) == [
        (0, 590, 50),
        (1, 10, 10),
    ]
    byte_limited_df = balanced_sample(docs, labels_df, max_rows=60, max_bytes=200)
    assert 150 < sum(len(row.text) for row in byte_limited_df.collect()) <= 200


@pytest.mark.parametrize(
    "labels, score", [([], 0.5), ([(2, 1), (5, 1), (6, None), (99, 0)], 0.75)]
)
def test_score_is_constant_when_training_data_lacks_a_class(spark, labels, score):
    docs = documents(spark, edge_case_rows())
    scored_df = score_quality(
        docs, fit_quality_model(docs, create_df(spark, LABELS_SCHEMA, labels))
    )
    assert [row.score for row in scored_df.collect()] == pytest.approx([score] * 11)


def test_trains_on_edge_case_rows_and_filters_without_modifying_them(spark):
    docs = documents(spark, edge_case_rows(500))
    labels_df = create_df(
        spark, LABELS_SCHEMA, [(1, 0), (5, 1), (6, 1), (6, 1), (None, 1), (4, 7)]
    )
    model = fit_quality_model(docs, labels_df, steps=40)
    filtered_rows = collect_sorted_rows(filter_by_quality(docs, model, 0.5))
    assert set(filtered_rows) <= set(collect_sorted_rows(docs))
    assert [row[0] for row in filtered_rows if row[0] in (1, 2, 5, 6)] == [5, 6, 6]
    assert score_quality(documents(spark, []), model).isEmpty()
