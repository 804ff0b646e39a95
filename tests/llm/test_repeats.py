"""Test exact substring deduplication against a brute-force count of every window."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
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
from tests.support import sort_rows, collect_sorted_rows
from tillroll.llm import queries, repeats, suffix_runs
from tillroll.llm.repeats import remove_repeats
from tillroll.llm.suffix_runs import (
    LOCATION_DTYPE,
    Run,
    Suffixes,
    merge_runs,
    common_prefix_lengths,
)


def brute_force_repeats(rows: list[tuple], length: int) -> list[tuple]:
    texts = [(row[0], (row[1] or "").encode()) for row in rows]
    window_counts = Counter(
        text[i : i + length] for _, text in texts for i in range(len(text) - length + 1)
    )
    results = []
    for doc_id, text in texts:
        duplicate_mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if window_counts[text[i : i + length]] > 1:
                duplicate_mask[i : i + length] = b"\1" * length
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        results.append((doc_id, len(text), spans, deduplicated))
    return sort_rows(results)


def collect_results(df) -> list[tuple]:
    return sort_rows(
        (*row[:2], list(map(tuple, row.spans)), row.kept) for row in df.collect()
    )


def build_run(strings: list[bytes]) -> Run:
    strings = sorted(strings)
    return Run(
        Suffixes(strings, strings, np.zeros(len(strings), LOCATION_DTYPE)),
        common_prefix_lengths(strings),
    )


BYTE_STRINGS_STRATEGY = st.lists(st.sampled_from([0, 1, 255]), max_size=9).map(bytes)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(BYTE_STRINGS_STRATEGY, min_size=1, max_size=12), min_size=1, max_size=9
    )
)
def test_round_tripped_runs_merge_in_sorted_order_with_correct_prefix_lengths(runs):
    merged = merge_runs([Run.decode(build_run(strings).encode()) for strings in runs])
    expected = sorted(string for strings in runs for string in strings)
    assert merged.suffixes.texts == merged.suffixes.leads == expected
    pairs = zip([b"", *expected], expected)
    assert merged.shared.tolist() == [len(os.path.commonprefix(pair)) for pair in pairs]


def test_merge_does_not_recompare_known_prefixes(monkeypatch):
    rng = random.Random(0)
    original_compare = suffix_runs._compare
    match_lengths = []

    def compare_spy(left: bytes, right: bytes, known_lcp: int) -> tuple[int, bool]:
        lcp, right_is_less = original_compare(left, right, known_lcp)
        match_lengths.append(lcp - known_lcp)
        return lcp, right_is_less

    monkeypatch.setattr(suffix_runs, "_compare", compare_spy)
    runs = [
        build_run([b"p" * 150 + rng.randbytes(2) for _ in range(50)]) for _ in range(16)
    ]
    lcp_increase = merge_runs(runs).shared.sum() - sum(run.shared.sum() for run in runs)
    assert sum(match_lengths) == lcp_increase


@pytest.mark.parametrize("length", [1, 14, 25])
def test_remove_repeats_matches_brute_force_on_two_letter_alphabet(spark, length):
    rng = random.Random(length)
    texts = ["".join(rng.choices("aé", k=rng.randrange(300))) for _ in range(60)] + [
        "xyz"
    ]
    result_df = remove_repeats(documents_from_texts(spark, texts), length)
    assert collect_results(result_df) == brute_force_repeats(
        list(enumerate(texts)), length
    )


def test_repeats_require_minimum_length_and_may_self_overlap(spark):
    short_text = random_text(1, 99)[:199]
    full_text = random_text(2, 99)[:200]
    texts = [
        f"<{short_text}>",
        f"[{short_text}]",
        f"<{full_text}>",
        f"[{full_text}]",
        "a" * 200,
        "b" * 201,
    ]
    result_df = remove_repeats(
        documents_from_texts(spark, [*texts, full_text[:100], full_text[100:]])
    )
    expected_spans = [[], [], [(1, 201)], [(1, 201)], [], [(0, 201)], [], []]
    assert [row[2] for row in collect_results(result_df)] == expected_spans


def test_splitting_skewed_merge_buckets_preserves_result(spark, monkeypatch):
    monkeypatch.setattr(repeats, "SIZING_SHARE", 1.0)
    original_merge = repeats._merge_buckets
    merge_calls = []
    monkeypatch.setattr(
        repeats,
        "_merge_buckets",
        lambda *args: merge_calls.append(1) or original_merge(*args),
    )
    passages = random_text(-1, 6), random_text(-2, 12)
    texts = [
        f"{random_text(n, 9, 30)} {passages[n % 2]} {random_text(~n, 9, 30)}"
        for n in range(3, 400)
    ]
    result_df = remove_repeats(
        documents_from_texts(spark, texts), 48, suffixes_per_merge=60
    )
    assert collect_results(result_df) == brute_force_repeats(list(enumerate(texts)), 48)
    assert len(merge_calls) > 2


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["awkward", "none"])
def test_remove_repeats_matches_brute_force_on_edge_cases(spark, rows):
    assert collect_results(
        remove_repeats(documents(spark, rows))
    ) == brute_force_repeats(rows, 200)


def test_suffix_dedup_query_matches_brute_force_on_sample_documents(spark, tiny_tables):
    rows = [(row["doc_id"], row["text"]) for row in read_parquet_rows(tiny_tables)]
    assert collect_sorted_rows(queries.suffix_dedup(spark, tiny_tables)) == [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in brute_force_repeats(rows, 200)
    ]
