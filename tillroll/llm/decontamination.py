"""Detect and remove benchmark passages in training documents.

The normalised benchmark items are indexed in a generalised suffix automaton. Each task streams the
words of its documents through it and tracks the longest match, so the corpus is never shuffled. A
benchmark too large for one automaton is split into shards, each of which takes one corpus pass.
"""

import math
from fractions import Fraction
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_set,
    expr,
    flatten,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tillroll.llm.automaton import SuffixAutomaton
from tillroll.llm.batches import (
    to_binary_array,
    flatten_bytes,
    map_column,
    merge_spans,
    sizes_to_offsets,
)
from tillroll.llm.corpus import repartition_if_small, text_or_empty
from tillroll.operators.lookup import join_null_safe
from tillroll.workspace import materialise

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
BYTES_PER_STEP = 1 << 20

# Lower-cases A-Z and maps every non-word byte to zero.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 0 for byte in range(256)
).lower()
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_MATCHES_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "hits": _SPANS_TYPE,
        "items": pa.list_(pa.string()),
        "longest_match": pa.int64(),
    }
)
_MATCHES_DDL = (
    "n_words long, hits array<struct<start: long, end: long>>, items array<string>, "
    "longest_match long"
)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    max_coverage: float = 0.05,
    words_per_automaton: int = 400_000,
) -> DataFrame:
    """Compute the overlap of each row of ``documents`` with ``benchmark`` (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A window
    is ``window`` consecutive words of an item, or the whole of a shorter item. A document's word
    counts as a hit if it is part of a matching window.

    The result has the input row as the struct ``document``, plus ``n_words``, ``n_hit``, ``hits``
    (the merged spans of hit words, as word indices from ``start`` to ``end``, exclusive), ``items``
    (the distinct ids of items with a matching window, as sorted strings), ``longest_match`` (the
    word count of the longest match with one item that ends in a window) and ``contaminated`` (true
    if there is a hit and the fraction of hit words is at least ``max_coverage``).

    A null text has no words. An item without words matches nothing, and one with a null id produces
    hits but is not listed. Duplicate rows each get a result, and empty inputs give no rows or no
    hits. ``words_per_automaton`` limits the size of each broadcast and does not affect the result.
    """
    *other_shards, last_shard = _shard_benchmark(benchmark, words_per_automaton)
    input_df = repartition_if_small(documents).select(
        struct("*").alias("document"),
        "doc_id",
        xxhash64("text").alias("text_hash"),
        text_or_empty().alias("text"),
    )
    matches_df = input_df.withColumn("own", _match_items(last_shard, window))
    if other_shards:
        matches_df = _merge_shard_matches(matches_df, input_df, other_shards, window)
    else:
        matches_df = matches_df.select("document", "own.*")
    threshold = Fraction(str(max_coverage)).limit_denominator(1_000_000)
    is_contaminated = f"n_hit > 0 AND n_hit * {threshold.denominator} >= n_words * {threshold.numerator}"
    return matches_df.withColumn(
        "n_hit",
        expr("aggregate(hits, 0L, (words, hit) -> words + hit.end - hit.start)"),
    ).withColumn("contaminated", expr(is_contaminated))


def decontaminate(documents: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop contaminated documents and remove the matched spans from the remaining ones.

    See ``find_contamination`` for ``options`` and edge cases. All columns are kept, and documents
    without a hit are unchanged. If present, ``n_chars`` is recomputed for modified texts.
    """
    retained_df = find_contamination(documents, benchmark, **options).filter(
        "NOT contaminated"
    )
    cleaned_text = when(
        col("n_hit") > 0, _remove_word_spans(col("document.text"), col("hits"))
    )
    document = col("document").withField("text", coalesce("cut", "document.text"))
    if "n_chars" in documents.columns:
        length = F.length("cut").cast(documents.schema["n_chars"].dataType)
        document = document.withField("n_chars", coalesce(length, "document.n_chars"))
    cleaned_df = retained_df.withColumn("cut", cleaned_text).select(
        document.alias("document")
    )
    return cleaned_df.select("document.*")


class _Words(NamedTuple):
    """The normalised words of a batch of texts, with each text's offset into the word array."""

    words: pa.Array
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Words":
        data, text_starts = flatten_bytes(texts)
        delimited = (
            np.insert(data, text_starts, 0).tobytes().translate(_NORMALIZATION_TABLE)
        )
        normalized = np.frombuffer(delimited, np.uint8)
        in_word = normalized != 0
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts, ends = boundaries[::2], boundaries[1::2]
        word_bytes = np.frombuffer(delimited.translate(None, b"\0"), np.uint8)
        offsets = np.searchsorted(starts, text_starts + np.arange(len(text_starts)))
        return cls(
            to_binary_array(word_bytes, sizes_to_offsets(ends - starts)), offsets
        )


class _Matcher:
    """Matches texts against a suffix automaton built from benchmark items."""

    def __init__(self, items: pa.Table, window: int):
        self.item_ids = items["item_id"].to_pylist()
        tokenized = _Words.of(items["text"].combine_chunks())
        encoded = tokenized.words.dictionary_encode()
        self.vocabulary = encoded.dictionary
        sequences = np.split(encoded.indices.to_numpy(), tokenized.offsets[1:-1])
        self.automaton = SuffixAutomaton(
            [word_ids.tolist() for word_ids in sequences], window
        )
        self.shortest_window = min([window, *filter(None, map(len, sequences))])

    def match(self, texts: pa.Array) -> pa.Array:
        tokenized = _Words.of(texts)
        word_ids = (
            pc.index_in(tokenized.words, self.vocabulary).fill_null(-1).to_numpy()
        )
        spans: dict[int, list] = {}
        items: dict[int, set] = {}
        longest = [0] * len(texts)
        for row, start, end in self._stretches(word_ids, tokenized.offsets):
            run_spans, run_items, match_length = self.automaton.find(
                word_ids[start:end].tolist()
            )
            if run_spans:
                spans.setdefault(row, []).append(
                    np.add(run_spans, start - tokenized.offsets[row])
                )
                items.setdefault(row, set()).update(
                    self.item_ids[item] for item in run_items
                )
                longest[row] = max(longest[row], match_length)
        results = [
            (n_words, [], [], 0) for n_words in np.diff(tokenized.offsets).tolist()
        ]
        for row, row_spans in spans.items():
            hits = list(zip(*merge_spans(*np.concatenate(row_spans).T)))
            results[row] = (
                results[row][0],
                hits,
                sorted(items[row] - {None}),
                longest[row],
            )
        return pa.array(results, _MATCHES_TYPE)

    def _stretches(self, word_ids: np.ndarray, offsets: np.ndarray) -> zip:
        """Return each text's runs of in-vocabulary words that are long enough to contain a window.

        An unknown word resets the automaton to its root, so each run is matched independently.
        """
        unknown = np.flatnonzero(word_ids < 0)
        starts = np.sort(np.concatenate([offsets[:-1], unknown + 1]))
        ends = np.sort(np.concatenate([offsets[1:], unknown]))
        long_enough = ends - starts >= self.shortest_window
        starts = starts[long_enough]
        ends = ends[long_enough]
        text_indices = np.searchsorted(offsets, starts, "right") - 1
        return zip(text_indices.tolist(), starts.tolist(), ends.tolist())


def _shard_benchmark(benchmark: DataFrame, words_per_shard: int) -> list[DataFrame]:
    items_df = benchmark.select(
        col("item_id").cast("string"), text_or_empty().alias("text")
    )
    items_df = items_df.filter(col("text").rlike(WORD_PATTERN)).distinct()
    n_words = (
        items_df.agg(F.sum(regexp_count("text", lit(WORD_PATTERN)))).first()[0] or 1
    )
    n_shards = math.ceil(n_words / words_per_shard)
    shard_id = pmod(xxhash64("item_id", "text"), lit(n_shards))
    return [items_df.filter(shard_id == shard) for shard in range(n_shards)]


def _match_items(items_df: DataFrame, window: int) -> Column:
    spark = items_df.sparkSession
    broadcast_matcher = spark.sparkContext.broadcast(
        _Matcher(items_df.toArrow(), window)
    )

    def match(texts: pa.Array) -> pa.Array:
        return broadcast_matcher.value.match(texts)

    return map_column(spark, match, [col("text")], _MATCHES_DDL, BYTES_PER_STEP)


def _merge_shard_matches(
    matches_df: DataFrame, input_df: DataFrame, shards: list[DataFrame], window: int
) -> DataFrame:
    """Match each remaining shard in a separate pass and merge the results with column ``own``."""
    join_keys = ["doc_id", "text_hash"]
    shard_matches = (
        input_df.select(*join_keys, _match_items(shard, window).alias("one"))
        for shard in shards
    )
    hit_dfs = [materialise(df.filter("one.longest_match > 0")) for df in shard_matches]
    other_matches_df = (
        reduce(DataFrame.union, hit_dfs)
        .groupBy(*join_keys)
        .agg(collect_set("one").alias("rest"))
    )
    all_matches = expr("array_append(coalesce(rest, array()), own)").alias("every")
    return (
        join_null_safe(matches_df, other_matches_df, join_keys, "left")
        .select("document", "own", all_matches)
        .selectExpr(
            "document",
            "own.n_words",
            """aggregate(
                array_sort(flatten(every.hits)),
                slice(own.hits, 1, 0),
                (runs, hit) -> if(
                    hit.start <= try_element_at(runs, -1).end,
                    array_append(
                        slice(runs, 1, size(runs) - 1),
                        named_struct(
                            'start', element_at(runs, -1).start,
                            'end', greatest(hit.end, element_at(runs, -1).end))),
                    array_append(runs, hit))) AS hits""",
            "array_sort(array_distinct(flatten(every.items))) AS items",
            "array_max(every.longest_match) AS longest_match",
        )
    )


def _remove_word_spans(text: Column, spans: Column) -> Column:
    """Remove the given word spans from the text, including the separators within each span."""
    separators = split(text, WORD_PATTERN)
    words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    tokens = flatten(zip_with(separators, words, lambda sep, word: array(sep, word)))
    keep_starts = array_prepend(spans["end"], 0)
    keep_ends = array_append(spans["start"], size(words))

    def join_retained_segments(tokens: Column) -> Column:
        def extract_segment(start: Column, end: Column) -> Column:
            return array_join(F.slice(tokens, 2 * start + 1, 2 * (end - start) + 1), "")

        return array_join(zip_with(keep_starts, keep_ends, extract_segment), "")

    # Transform a single-element array so that the token array is evaluated only once.
    return transform(array(tokens), join_retained_segments)[0]
