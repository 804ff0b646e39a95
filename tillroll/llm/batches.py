"""Helpers for running numpy over size-limited Arrow batches inside Spark tasks."""

import os
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf


def map_batches(df: DataFrame, func: Callable, schema: str) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, making this package importable on local workers."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_column(
    spark: SparkSession,
    func: Callable[..., pa.Array],
    columns: list[Column],
    return_type: str,
    max_bytes: int,
) -> Column:
    """Apply ``func`` as an Arrow UDF, in slices of about ``max_bytes`` of the first column."""
    prepare_workers(spark)

    def apply_in_slices(*arrays: pa.Array) -> pa.Array:
        slices = slice_by_bytes(arrays[0], max_bytes)
        return pa.concat_arrays(
            [func(*(array[part] for array in arrays)) for part in slices]
        )

    # The optimiser would copy a deterministic UDF into every filter on its result.
    return arrow_udf(apply_in_slices, return_type).asNondeterministic()(*columns)


def prepare_workers(spark: SparkSession) -> None:
    """Add this package's root to the Python workers' ``PYTHONPATH`` in local mode.

    On a cluster, the package is installed on the executors or shipped with ``--py-files``.
    """
    sc = spark.sparkContext
    package_root = str(Path(__file__).resolve().parents[2])
    python_paths = sc.environment.get("PYTHONPATH", "").split(os.pathsep)
    if sc.master.startswith("local") and package_root not in python_paths:
        sc.environment["PYTHONPATH"] = os.pathsep.join(
            filter(None, [*python_paths, package_root])
        )


def limit_batch_bytes(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so each has at most ``max_bytes`` in ``column``, or a single oversized row."""
    for batch in batches:
        for part in slice_by_bytes(batch[column], max_bytes):
            yield batch[part]


def slice_by_bytes(values: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield consecutive slices of a string or binary array, each up to ``max_bytes`` or one value."""
    return slice_by_size(pc.binary_length(values).fill_null(0).to_numpy(), max_bytes)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``limit``, or one oversized item."""
    offsets = sizes_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of a non-null string or binary array."""
    _, offsets, data = (binary := values.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the end offset of the last item."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:], dtype=np.int64)
    return offsets


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def group_offsets(keys: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of each run of equal keys."""
    if not len(keys):
        return np.zeros(1, np.int64)
    return np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    if not len(starts):
        return starts, ends
    starts, ends = np.sort(starts), np.sort(ends)
    has_gap = starts[1:] > ends[:-1]
    return starts[np.append(True, has_gap)], ends[np.append(has_gap, True)]


def remove_spans(text: bytes, starts: np.ndarray, ends: np.ndarray) -> bytes:
    """Remove the given sorted, disjoint spans from ``text``."""
    retained_spans = zip([0, *ends.tolist()], [*starts.tolist(), len(text)])
    return b"".join(text[start:end] for start, end in retained_spans)
