"""Test suffix automaton matching of benchmark n-grams against a brute-force lookup."""

import hashlib
import random
import re
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    edge_case_rows,
    documents,
    documents_from_texts,
    random_text,
    read_parquet_rows,
)
from tests.support import create_df, sort_rows, collect_sorted_rows
from tillroll.llm import queries
from tillroll.llm.automaton import SuffixAutomaton
from tillroll.llm.decontamination import decontaminate, find_contamination

BENCHMARK_SCHEMA = "item_id long, text string"


def split_words(text: str | None) -> tuple:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force_contamination(
    rows: list[tuple], items: list[tuple], window: int = 13
) -> list[tuple]:
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = split_words(text)
        for i in range(max(len(words) - window + 1, bool(words))):
            ngram_index[words[i : i + window]].add(item_id)
    results, sizes = [], set(map(len, ngram_index))
    for doc_id, text, *_ in rows:
        words, hit_positions, matched_ids = split_words(text), set(), set()
        for i, size in (
            (i, size) for size in sizes for i in range(len(words) - size + 1)
        ):
            if words[i : i + size] in ngram_index:
                hit_positions.update(range(i, i + size))
                matched_ids |= ngram_index[words[i : i + size]]
        ids = sorted(map(str, matched_ids - {None}))
        results.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                ids,
                20 * len(hit_positions) >= max(len(words), 1),
            )
        )
    return sort_rows(results)


def contamination_summary(df) -> list[tuple]:
    return collect_sorted_rows(
        df.select("document.doc_id", "n_words", "n_hit", "items", "contaminated")
    )


WORDS_STRATEGY = st.lists(st.integers(0, 2), max_size=12).map(bytes)


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(WORDS_STRATEGY, max_size=5), WORDS_STRATEGY, st.integers(1, 5))
def test_automaton_tracks_longest_matches_and_finds_all_ngrams(items, text, window):
    automaton = SuffixAutomaton(items, window)
    spans = [(start, end) for end in range(1, len(text) + 1) for start in range(end)]
    matches = [
        (start, end)
        for start, end in spans
        if any(text[start:end] in item for item in items)
    ]
    for end, (_, match_length) in enumerate(automaton.stream(text), 1):
        assert match_length == max(
            (stop - start for start, stop in matches if stop == end), default=0
        )
    expected = {
        ((start, end), item_index)
        for start, end in matches
        for item_index, item in enumerate(items)
        if text[start:end] in item and end - start == min(window, len(item))
    }
    actual_spans, actual_items, _ = automaton.find(text)
    assert set(actual_spans) == {span for span, _ in expected}
    assert actual_items == {item_index for _, item_index in expected}


@pytest.mark.parametrize(
    "words_per_automaton", [1_000, 50], ids=["one pass", "several"]
)
def test_contamination_matches_brute_force_on_random_texts(spark, words_per_automaton):
    rng = random.Random(1)
    items = [
        (item_id, random_text(-item_id, rng.randrange(3, 12), 4))
        for item_id in range(1, 20)
    ]
    texts = [random_text(seed, rng.randrange(60), 5) for seed in range(100, 200)]
    result_df = find_contamination(
        documents_from_texts(spark, texts),
        create_df(spark, BENCHMARK_SCHEMA, items),
        5,
        0.05,
        words_per_automaton,
    )
    assert contamination_summary(result_df) == brute_force_contamination(
        list(enumerate(texts)), items, 5
    )


EDGE_CASE_ITEMS = [
    (10, "ONE-two"),
    (9, "two"),
    (9, "É😀"),
    (None, "id at"),
    (3, None),
    (4, "?!"),
]


@pytest.mark.parametrize(
    "rows, items",
    [
        (edge_case_rows(), EDGE_CASE_ITEMS),
        (edge_case_rows(), []),
        ([], EDGE_CASE_ITEMS),
    ],
)
def test_contamination_matches_brute_force_on_edge_cases(spark, rows, items):
    result_df = find_contamination(
        documents(spark, rows), create_df(spark, BENCHMARK_SCHEMA, items)
    )
    assert contamination_summary(result_df) == brute_force_contamination(rows, items)


def test_drops_documents_at_five_percent_coverage_and_removes_spans_below_it(spark):
    item = random_text(1, 13)
    prefix = random_text(2, 247)
    suffix = "Été."
    rows = [
        (1, f"{prefix} {item}"),
        (2, f"{prefix} ({item.upper()}) {suffix}"),
        (3, prefix),
        (4,),
    ]
    docs = documents(spark, rows)
    clean_df = decontaminate(docs, create_df(spark, BENCHMARK_SCHEMA, [(1, item)]))
    expected_text = f"{prefix} () {suffix}"
    assert clean_df.dtypes == docs.dtypes
    assert collect_sorted_rows(clean_df.select("doc_id", "text", "n_chars")) == [
        (2, expected_text, len(expected_text)),
        (3, prefix, None),
        (4, None, None),
    ]


def test_removes_spans_at_start_middle_and_end(spark):
    docs = documents_from_texts(spark, ["a b, x a-b é\na b"])
    benchmark_df = create_df(spark, BENCHMARK_SCHEMA, [(1, "A b")])
    assert decontaminate(docs, benchmark_df, max_coverage=1).first().text == ", x  é\n"


def test_contamination_query_matches_brute_force_on_sample_documents(
    spark, sample_tables
):
    rows = [(row["doc_id"], row["text"]) for row in read_parquet_rows(sample_tables)]
    items = [
        (row["item_id"], row["text"])
        for row in read_parquet_rows(sample_tables, "benchmark")
    ]
    result_df = queries.benchmark_contamination(spark, sample_tables).drop(
        "longest_match"
    )
    assert collect_sorted_rows(result_df) == [
        (
            *counts,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            contaminated,
        )
        for *counts, ids, contaminated in brute_force_contamination(rows, items)
    ]
