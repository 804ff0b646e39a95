"""Test lattice scores against exhaustive segmentation, and the baseline against unigram counts."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.llm.support import edge_case_rows, documents, read_parquet_rows
from tests.support import collect_sorted_rows
from tillroll.llm import queries
from tillroll.llm.corpus import get_tokenizer_path
from tillroll.llm.lattice import PieceModel
from tillroll.llm.likelihood import score_likelihood

SCORES = {
    b" ": -2.0,
    b"a": -1.0,
    b"b": -2.5,
    b" a": -1.5,
    b"ab": -3.0,
    b"aab": -2.0,
    b"bb": -9.0,
}
PIECES = list(dict.fromkeys([*(bytes([byte]) for byte in range(256)), *SCORES]))
MODEL = PieceModel.from_scores(SCORES)


def enumerate_segmentations(text: bytes) -> list[list[int]]:
    if not text:
        return [[]]
    prefix_matches = [
        (piece_id, piece)
        for piece_id, piece in enumerate(PIECES)
        if text.startswith(piece)
    ]
    return [
        [piece_id, *tail]
        for piece_id, piece in prefix_matches
        for tail in enumerate_segmentations(text[len(piece) :])
    ]


def brute_force_likelihood(
    rows: list[tuple], is_training, model: PieceModel
) -> list[tuple]:
    tokenized_docs = [
        (row[0], [*(row[1] or "").encode().lower().split(), None]) for row in rows
    ]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if is_training(doc_id)
        for token in tokens
    )
    smoothed_total = counts.total() + len(counts) + 1
    results = []
    for doc_id, tokens in tokenized_docs:
        baseline = sum(
            math.log10((counts[token] + 1) / smoothed_total) for token in tokens
        )
        words_log_prob = (
            model.log_probabilities(pa.array(tokens[:-1])).sum() if tokens[:-1] else 0
        )
        num_in_vocab = sum(token in counts for token in tokens)
        score = words_log_prob + model.end_weight
        metrics = (
            len(tokens),
            num_in_vocab,
            counts.total(),
            baseline,
            score / math.log(10),
        )
        results.append((doc_id, not is_training(doc_id), *metrics))
    return results


def assert_close(actual: list[tuple], expected: list[tuple]) -> None:
    sorted_results = (
        sorted(rows, key=lambda row: (str(row[0]), row[-1]))
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(*sorted_results, strict=True):
        assert actual_row[:5] == expected_row[:5] and actual_row[5:] == pytest.approx(
            expected_row[5:], rel=1e-10
        )


def test_forward_backward_sums_over_all_segmentations():
    words = ["aab", "abaabb", "é", "b" * 9]
    counts = np.array([3, 1, 2, 1])
    expected_log_probs = []
    expected_counts = np.zeros(len(MODEL.log_weights))
    for word, count in zip(words, counts):
        paths = enumerate_segmentations(f" {word}".encode())
        path_probs = [math.exp(MODEL.log_weights[path].sum()) for path in paths]
        expected_log_probs.append(math.log(sum(path_probs)))
        for path, prob in zip(paths, path_probs):
            np.add.at(expected_counts, path, count * prob / sum(path_probs))
    assert MODEL.log_probabilities(pa.array(words)) == pytest.approx(expected_log_probs)
    assert MODEL.expected_counts(pa.array(words), counts) == pytest.approx(
        expected_counts
    )


def test_very_long_word_does_not_underflow():
    (log_prob,) = MODEL.log_probabilities(pa.array(["z" * 70_000]))
    assert log_prob == pytest.approx(
        MODEL.log_weights[32] + 70_000 * MODEL.log_weights[ord("z")]
    )


@pytest.mark.parametrize(
    "rows, trained_below, common_words",
    [(edge_case_rows(), 7, 100), (edge_case_rows(), -(2**63), 0), ([], 7, 100)],
    ids=["awkward", "no training", "none"],
)
def test_likelihood_matches_brute_force_on_edge_cases(
    spark, rows, trained_below, common_words
):
    is_training = col("doc_id") < trained_below
    scores_df = score_likelihood(
        documents(spark, rows), MODEL, is_training, 0, common_words
    )
    expected = brute_force_likelihood(
        rows, lambda doc_id: doc_id is not None and doc_id < trained_below, MODEL
    )
    assert_close(collect_sorted_rows(scores_df.drop("perplexity")), expected)


def test_query_counts_are_exact_and_training_improves_held_out_likelihood(
    spark, tiny_tables
):
    rows = [(row["doc_id"], row["text"]) for row in read_parquet_rows(tiny_tables)]
    initial_model = PieceModel.from_sentencepiece(
        get_tokenizer_path("piece_bpe_32k.model")
    )
    assert np.exp(initial_model.log_weights).sum() == pytest.approx(1)
    expected = brute_force_likelihood(
        rows, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 7 != 2, initial_model
    )
    actual = collect_sorted_rows(queries.lattice_likelihood(spark, tiny_tables))
    assert_close([row[:6] for row in actual], [row[:6] for row in expected])
    trained_score, initial_score = (
        sum(row[6] for row in scores if row[1]) for scores in (actual, expected)
    )
    assert 0.8 * initial_score < trained_score < 0
