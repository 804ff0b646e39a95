"""Exact substring deduplication of a corpus, using a distributed merge sort of suffixes.

Each task selects the anchored suffixes of its texts (see ``anchors``), hash-partitions them by
core, sorts them, and sends each bucket one front-coded run. The bucket's task merges its runs with
a loser tree (see ``suffix_runs``) and finds repeated windows from the common prefix lengths.

A bucket skewed by a frequent core is split across tasks. Its runs are merged in several parts, each
of which forwards its distinct suffixes to another shuffle round with longer cores. The final cores
are whole windows, and each part forwards only one copy of each, so the result is exact at any skew.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    octet_length,
    pmod,
    struct,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from tillroll.llm import anchors
from tillroll.llm.anchors import Anchoring, Spans
from tillroll.llm.batches import (
    limit_batch_bytes,
    flatten_bytes,
    group_offsets,
    map_batches,
    map_column,
    merge_spans,
    sizes_to_offsets,
    remove_spans,
)
from tillroll.llm.corpus import (
    materialise_and_clean_shuffle,
    repartition_if_small,
    text_or_empty,
    deterministic_uniform,
)
from tillroll.llm.suffix_runs import (
    LOCATION_DTYPE,
    Run,
    Suffixes,
    merge_runs,
    common_prefix_lengths,
    argsort_strings,
)
from tillroll.workspace import drop_materialised, materialise, get_parallelism

BYTES_PER_SORT = 8 << 20
SIZING_SHARE = 0.05

# Each row holds either an encoded run to shuffle to a bucket or a detected duplicate span.
_ROWS_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        "suffixes": pa.int64(),
        "run": pa.binary(),
        "doc_key": pa.int64(),
        "text_hash": pa.int32(),
        "start": pa.int32(),
        "end": pa.int32(),
    }
)
_ROWS_DDL = "bucket long, suffixes long, run binary, doc_key long, text_hash int, start int, end int"
# By default, Parquet would buffer 100 runs before checking the row group size.
_LARGE_ROW_WRITE_OPTIONS = {
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 16,
}


class _ShuffleConfig(NamedTuple):
    """Suffix anchoring and partitioning settings for one shuffle round."""

    number: int
    anchoring: Anchoring
    buckets: int


def remove_repeats(
    documents: DataFrame, length: int = 200, suffixes_per_merge: int = 100_000
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte substring that occurs more than once.

    Texts are compared as UTF-8 bytes, and substrings never cross document boundaries. Occurrences
    may be in the same text and may overlap. All occurrences are removed, and duplicates are
    detected on the original input only.

    Returns ``doc_id``, ``n_bytes``, ``spans`` (the maximal removed ``[start, end)`` ranges) and
    ``kept`` (the remaining bytes, which may split a multi-byte character) for each row. Null text
    is treated as empty, duplicate rows count as repeats of each other, null ids are treated like
    any other id, other columns are ignored, and empty input gives empty output.
    ``suffixes_per_merge`` bounds per-task memory and does not affect the result.
    """
    join_keys = ["doc_key", "text_hash"]
    texts = repartition_if_small(documents).select(
        "doc_id",
        coalesce(col("doc_id").cast("long"), xxhash64("text")).alias("doc_key"),
        F.hash("text").alias("text_hash"),
        text_or_empty().cast("binary").alias("text"),
    )
    spans = _find_spans(
        texts.drop("doc_id"), Anchoring.for_length(length), suffixes_per_merge
    )
    spans_by_text = spans.groupBy(*join_keys).agg(
        collect_set(struct("start", "end")).alias("found")
    )
    deduplicated = map_column(
        documents.sparkSession,
        _remove_spans_from_texts,
        [col("text"), col("found")],
        "spans array<struct<start: int, end: int>>, kept binary",
        BYTES_PER_SORT,
    )
    return (
        texts.join(materialise_and_clean_shuffle(spans_by_text), join_keys, "left")
        .select(
            "doc_id",
            octet_length("text").cast("long").alias("n_bytes"),
            deduplicated.alias("cut"),
        )
        .select("doc_id", "n_bytes", "cut.*")
    )


def _find_spans(texts: DataFrame, anchoring: Anchoring, limit: int) -> DataFrame:
    """Find spans that together cover all repeated windows in the texts."""

    def get_bucket_count(suffixes: float) -> int:
        return max(get_parallelism(texts.sparkSession), math.ceil(2 * suffixes / limit))

    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    exchange = _ShuffleConfig(
        0, anchoring, get_bucket_count(2 * total_bytes / (anchoring.reach + 1))
    )
    sort_fn = partial(_sort_text_suffixes, exchange=exchange)
    sample = texts.filter(deterministic_uniform("doc_key", "text_hash") < SIZING_SHARE)
    sizes = _bucket_sizes(
        map_batches(sample, sort_fn, _ROWS_DDL), F.sum("suffixes") / SIZING_SHARE
    )
    # Sort first so that a retried task produces the same runs regardless of input row order.
    runs = map_batches(
        texts.sortWithinPartitions("doc_key", "text_hash"), sort_fn, _ROWS_DDL
    )
    round_results = []
    while True:
        merged = _merge_buckets(runs, sizes, exchange, limit)
        round_results.append(
            materialise_and_clean_shuffle(merged, **_LARGE_ROW_WRITE_OPTIONS)
        )
        drop_materialised(runs)
        pending_runs = round_results[-1].filter("run IS NOT NULL")
        num_pending = round_results[-1].agg(F.sum("suffixes")).first()[0]
        if not num_pending:
            return reduce(DataFrame.union, round_results).filter("start IS NOT NULL")
        exchange = _ShuffleConfig(
            exchange.number + 1,
            exchange.anchoring.halved(),
            get_bucket_count(num_pending),
        )
        sort_fn = partial(_rebuild_runs, exchange=exchange)
        runs = materialise(
            map_batches(pending_runs.select("run"), sort_fn, _ROWS_DDL),
            **_LARGE_ROW_WRITE_OPTIONS,
        )
        sizes = _bucket_sizes(runs, F.sum("suffixes"))


def _bucket_sizes(runs: DataFrame, size: Column) -> DataFrame:
    return runs.groupBy("bucket").agg(size.alias("size"))


def _merge_buckets(
    runs: DataFrame, sizes: DataFrame, exchange: _ShuffleConfig, limit: int
) -> DataFrame:
    skewed_buckets = sizes.selectExpr(
        "bucket", f"ceil(size / {limit}) AS parts"
    ).filter("parts > 1")

    def merge_group(key: tuple, rows: pa.Table) -> pa.Table:
        _, part = key
        return _merge_bucket(rows, exchange.anchoring, whole=not part.is_valid)

    return (
        runs.join(materialise(skewed_buckets), "bucket", "left")
        .select(
            *_ROWS_SCHEMA.names, pmod(xxhash64("run", "doc_key"), "parts").alias("part")
        )
        .groupBy("bucket", "part")
        .applyInArrow(merge_group, _ROWS_DDL)
    )


def _sort_text_suffixes(
    batches: Iterable[pa.RecordBatch], exchange: _ShuffleConfig
) -> Iterator[pa.RecordBatch]:
    for batch in limit_batch_bytes(batches, "text", BYTES_PER_SORT):
        data, offsets = flatten_bytes(batch["text"])
        content, all_windows = data.tobytes(), range(
            len(data) - exchange.anchoring.length + 1
        )
        for chunk_start in all_windows[::BYTES_PER_SORT]:
            windows = all_windows[chunk_start : chunk_start + BYTES_PER_SORT]
            anchor_columns = anchors.choose_anchors(
                data, offsets, windows, exchange.anchoring
            )
            # Periodic text has an anchor in every period, so it may need several sorts.
            num_sorts = 1 + len(anchor_columns[0]) * 64 // BYTES_PER_SORT
            for rows, *bounds in zip(
                *(np.array_split(column, num_sorts) for column in anchor_columns)
            ):
                starts, positions, ends = (column.tolist() for column in bounds)
                locations = np.empty(len(rows), LOCATION_DTYPE)
                locations["doc_id"] = batch["doc_key"].to_numpy()[rows]
                locations["text_hash"] = batch["text_hash"].to_numpy()[rows]
                locations["position"] = positions - offsets[rows]
                texts = [content[start:end] for start, end in zip(positions, ends)]
                leads = [content[start:end] for start, end in zip(starts, positions)]
                yield from _sort_into_runs(Suffixes(texts, leads, locations), exchange)


def _rebuild_runs(
    batches: Iterable[pa.RecordBatch], exchange: _ShuffleConfig
) -> Iterator[pa.RecordBatch]:
    for run in (run for batch in batches for run in batch["run"]):
        yield from _sort_into_runs(Run.decode(run.as_py()).suffixes, exchange)


def _sort_into_runs(
    suffixes: Suffixes, exchange: _ShuffleConfig
) -> Iterator[pa.RecordBatch]:
    """Deduplicate suffixes locally, yielding the duplicate spans and one sorted run per bucket."""
    suffixes, duplicate_spans = anchors.deduplicate_suffixes(suffixes)
    yield _spans_to_rows(duplicate_spans, exchange.buckets)
    core_length = exchange.anchoring.core
    hashes = (
        xxh3_64_intdigest(text[:core_length], exchange.number)
        for text in suffixes.texts
    )
    buckets = (np.fromiter(hashes, np.uint64) % exchange.buckets).astype(np.int64)
    order = argsort_strings(suffixes.texts)
    order = order[np.argsort(buckets[order], kind="stable")]
    combined_run = _build_run(suffixes, order)
    offsets = group_offsets(buckets[order])
    yield _rows(
        bucket=buckets[order[offsets[:-1]]],
        suffixes=np.diff(offsets),
        run=[
            combined_run.between(start, stop).encode()
            for start, stop in pairwise(offsets.tolist())
        ],
    )


def _merge_bucket(rows: pa.Table, anchoring: Anchoring, whole: bool) -> pa.Table:
    """Merge runs and return repeated spans, plus next-round suffixes if the bucket was split."""
    results = (
        rows.filter(rows["run"].is_null())
        .select(_ROWS_SCHEMA.names)
        .cast(_ROWS_SCHEMA)
        .to_batches()
    )
    runs = [Run.decode(run.as_py()) for run in pc.drop_null(rows["run"])]
    if runs:
        merged = merge_runs(runs)
        results.append(_spans_to_rows(anchors.find_repeated_spans(merged, anchoring)))
        if not whole:
            reanchored = anchors.halve_anchor_reach(
                anchors.deduplicate_suffixes(merged.suffixes)[0], anchoring
            )
            distinct, _ = anchors.deduplicate_suffixes(reanchored)
            run = _build_run(distinct, argsort_strings(distinct.texts))
            results.append(_rows(suffixes=[len(distinct.texts)], run=[run.encode()]))
    return pa.Table.from_batches(results, _ROWS_SCHEMA)


def _build_run(suffixes: Suffixes, order: np.ndarray) -> Run:
    sorted_suffixes = suffixes.take(order)
    return Run(sorted_suffixes, common_prefix_lengths(sorted_suffixes.texts))


def _spans_to_rows(spans: Spans, buckets: int = 1) -> pa.RecordBatch:
    """Merge overlapping or adjacent spans into pass-through rows, spread evenly across buckets."""
    order = np.lexsort((spans.places["text_hash"], spans.places["doc_id"]))
    locations = spans.places[order]
    doc_offsets = group_offsets(locations[["doc_id", "text_hash"]])
    packed_positions = (
        np.repeat(doc_offsets[:-1], np.diff(doc_offsets)) << 32
    ) + locations["position"]
    starts, ends = merge_spans(
        packed_positions - spans.before[order], packed_positions + spans.after[order]
    )
    span_docs = locations[starts >> 32]
    return _rows(
        bucket=(span_docs["doc_id"] ^ span_docs["text_hash"]) % buckets,
        doc_key=span_docs["doc_id"].copy(),
        text_hash=span_docs["text_hash"].copy(),
        start=starts.astype(np.int32),
        end=ends.astype(np.int32),
    )


def _rows(**columns) -> pa.RecordBatch:
    num_rows = len(next(iter(columns.values())))
    null_columns = {
        field.name: pa.nulls(num_rows, field.type) for field in _ROWS_SCHEMA
    }
    return pa.RecordBatch.from_pydict(null_columns | columns, _ROWS_SCHEMA)


def _remove_spans_from_texts(texts: pa.Array, found: pa.Array) -> pa.Array:
    row_bases = found.value_parent_indices().to_numpy() << 32
    starts, ends = merge_spans(
        *(row_bases + bound.to_numpy() for bound in found.flatten().flatten())
    )
    offsets = sizes_to_offsets(np.bincount(starts >> 32, minlength=len(texts)))
    starts, ends = starts.astype(np.int32), ends.astype(np.int32)
    deduplicated = [
        (
            remove_spans(text, starts[first:stop], ends[first:stop])
            if stop > first
            else text
        )
        for text, (first, stop) in zip(texts.to_pylist(), pairwise(offsets.tolist()))
    ]
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    columns = [
        pa.ListArray.from_arrays(offsets, spans),
        pa.array(deduplicated, pa.binary()),
    ]
    return pa.StructArray.from_arrays(columns, ["spans", "kept"])
