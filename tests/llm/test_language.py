"""Test character models against the Kneser-Ney formula, and language ID on held-out documents."""

from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    edge_case_rows,
    documents,
    documents_from_texts,
    read_parquet_rows,
)
from tests.support import collect_sorted_rows
from tillroll.llm import queries
from tillroll.llm.kneser_ney import (
    NUM_CODE_POINTS,
    CharacterModel,
    NormalizedCharacters,
    NGrams,
)
from tillroll.llm.language import fit_language_model, identify_language


def reference_probability(counts: Counter, ngram: str) -> float:
    if not ngram:
        return 1 / NUM_CODE_POINTS
    lower_order_prob = reference_probability(
        Counter(observed[1:] for observed in counts), ngram[1:]
    )
    successor_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    if not successor_counts:
        return lower_order_prob
    n1, n2 = (list(counts.values()).count(frequency) + 1 for frequency in (1, 2))
    discount = n1 / (n1 + 2 * n2)
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(successor_counts) * lower_order_prob
    ) / sum(successor_counts)


def test_character_model_matches_interpolated_kneser_ney():
    texts = ["abracadabra", "a cab"]
    unique_ngrams, indices, _ = NormalizedCharacters(
        [text.encode() for text in texts], 3
    ).grams(0, 99)
    model = CharacterModel.estimate(NGrams(unique_ngrams), np.bincount(indices))
    counts = Counter(f"  {text}"[i : i + 3] for text in texts for i in range(len(text)))
    for context in ("ab", "  ", "zc", "zz"):
        ngrams = [context + character for character in "abcdr é"]
        actual = model.probabilities(
            NGrams(np.array([[*map(ord, ngram)] for ngram in ngrams], "u4"))
        )
        assert actual == pytest.approx(
            [reference_probability(counts, ngram) for ngram in ngrams], rel=1e-5
        )
        assert actual[:-1].sum() + (NUM_CODE_POINTS - 6) * actual[-1] == pytest.approx(
            1
        )


def test_ngrams_are_independent_of_chunk_boundaries():
    characters = NormalizedCharacters([b"", "Ét 7\n".encode(), b"ok"], 2)
    chunks = [characters.grams(start, start + 3) for start in (0, 3, 6)]
    ngrams = [
        "".join(map(chr, ngram))
        for unique_ngrams, indices, _ in chunks
        for ngram in unique_ngrams[indices]
    ]
    assert ngrams == [" é", "ét", "t ", " 0", "0 ", " o", "ok"]


def test_identifies_language_of_held_out_documents(spark, sample_tables):
    lang_by_id = {
        row["doc_id"]: row["lang"] for row in read_parquet_rows(sample_tables)
    }
    predictions = queries.language_id(spark, sample_tables).filter("held_out").collect()
    assert (
        np.mean([row.lang_pred == lang_by_id[row.doc_id] for row in predictions]) > 0.97
    )
    assert np.mean([row.rejected for row in predictions]) < 0.05
    assert all(0.25 <= row.score <= 1 for row in predictions)


def test_rejects_unknown_language_and_classifies_on_full_text(spark, sample_tables):
    model = fit_language_model(queries.table(spark, sample_tables, "documents"))
    german, english = (
        " ".join(
            row["text"]
            for row in read_parquet_rows(sample_tables)
            if row["lang"] == lang
        )
        for lang in ("de", "en")
    )
    texts = ["Это совсем другой язык. " * 20, german[:50_000] + english]
    unknown, mixed = sorted(
        identify_language(documents_from_texts(spark, texts), model).collect()
    )
    assert unknown.rejected and unknown.lang_pred in model.languages
    assert (mixed.lang_pred, mixed.rejected) == ("en", False)


def test_predicts_und_for_texts_without_letters_or_empty_model(spark):
    docs = documents(spark, [*edge_case_rows(), (8, "12 + 3", "xx")])
    empty_docs = documents(spark, [])
    model = fit_language_model(docs)
    assert model.languages == ["de", "en", "fr"]
    undetermined_df = identify_language(docs, model).filter(
        "lang_pred = 'und' AND score = 0"
    )
    assert collect_sorted_rows(undetermined_df.select("document.doc_id")) == [
        (1,),
        (2,),
        (3,),
        (8,),
    ]
    assert identify_language(empty_docs, model).isEmpty()
    untrained_predictions_df = identify_language(docs, fit_language_model(empty_docs))
    assert collect_sorted_rows(
        untrained_predictions_df.groupBy("lang_pred").count()
    ) == [("und", 12)]
