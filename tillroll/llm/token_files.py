"""Write and read a corpus as token ids in Simple-8b files.

A folder contains ``*.s8b`` shards and a Parquet ``manifest`` table that lists each shard with its
global token offset. Every task attempt writes to unique file names, and only shards in the manifest
are read, so failed or retried tasks never drop or duplicate a document.

A shard is a sequence of little-endian 64-bit words, suitable for memory mapping:

    the magic bytes ``TILLS8B1``, and the lengths of the seven sections that follow
    doc_ids         the non-null document ids; documents with a null id are stored first
    doc_offsets     the starting token offset of each document, plus the end offset
    word_offsets    the starting word offset of each block of token ids, plus the end offset
    escape_offsets  the same for escapes
    words           the Simple-8b words
    escapes         the values that were too wide for a word
    checksum        the CRC-32 of the six preceding sections
"""

import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, left, lit, xxhash64

from tillroll.llm import simple8b
from tillroll.llm.batches import (
    to_binary_array,
    limit_batch_bytes,
    map_batches,
    sizes_to_offsets,
    slice_by_size,
)
from tillroll.llm.corpus import partition_salt, text_or_empty
from tillroll.llm.tokenizing import TextEncoder
from tillroll.operators.ordered import add_window_columns
from tillroll.sources.filesystem import is_write_complete, resolve_path
from tillroll.workspace import materialise, get_parallelism

MAGIC = b"TILLS8B1"
NUM_SECTIONS = 7
# Spark collects a sample of the sort keys on the driver, so they include only a text prefix.
PREFIX_LENGTH = 32
BYTES_PER_BATCH = 4 << 20
IDS_PER_BATCH = 1 << 19
IDS_PER_READ_TASK = 1 << 26


class Shard(NamedTuple):
    """The contents of one shard file."""

    doc_ids: np.ndarray
    doc_offsets: np.ndarray
    packed: simple8b.PackedValues

    @classmethod
    def parse(cls, content: bytes) -> "Shard":
        """Parse bytes or a memory map as a zero-copy shard; raise ``ValueError`` if corrupt."""
        if (
            content[:8] != MAGIC
            or len(content) % 8
            or len(content) <= 8 * (1 + NUM_SECTIONS)
        ):
            raise ValueError("not a token shard")
        words = np.frombuffer(content, "<i8")
        lengths = words[1 : 1 + NUM_SECTIONS]
        body = words[1 + NUM_SECTIONS :]
        if lengths.sum() != len(body) or zlib.crc32(body[:-1]) != body[-1]:
            raise ValueError("the token shard is cut off or damaged")
        doc_ids, doc_offsets, *offsets, encoded, escapes, _ = np.split(
            body, lengths.cumsum()[:-1]
        )
        packed = simple8b.PackedValues(
            *offsets, encoded.view("<u8"), escapes.view("<u8")
        )
        return cls(doc_ids, doc_offsets, packed)

    def write(self, stream) -> None:
        sections = [self.doc_ids, self.doc_offsets, *self.packed]
        stream.write(MAGIC + np.array([*map(len, sections), 1], "<i8").tobytes())
        checksum = 0
        for section in sections:
            content = section.astype("<u8", copy=False).tobytes()
            checksum = zlib.crc32(content, checksum)
            stream.write(content)
        stream.write(checksum.to_bytes(8, "little"))

    def ids(self, start_doc: int, stop_doc: int) -> np.ndarray:
        """Return the token ids of the documents in the index range ``[start_doc, stop_doc)``."""
        start, end = self.doc_offsets[[start_doc, stop_doc]].tolist()
        return simple8b.unpack(self.packed, start, end).astype("<u4")


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int = 0,
    shard_ids: int = 1 << 23,
) -> None:
    """Tokenise each full text, append ``end_id`` and write the ids in ascending ``doc_id`` order.

    ``tokenizer_path`` is a ``tokenizers`` JSON file that only the driver needs to read. ``folder``
    must be accessible to Spark and Arrow on all executors, and must not contain a completed
    manifest. A shard is closed once it has at least ``shard_ids`` token ids.

    A null text is treated as empty and yields only the end id. Null document ids sort first, and
    ties are broken by text prefix, then by text hash. Duplicate rows are kept and spread across
    tasks, however many there are. Other columns are ignored, and empty input produces an empty
    manifest.
    """
    spark = documents.sparkSession
    if is_write_complete(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds token files")
    filesystem, hadoop_path = resolve_path(spark, folder)
    filesystem.mkdirs(hadoop_path)
    uri = _resolve_uri(spark, folder)
    definition = spark.sparkContext.broadcast(Path(tokenizer_path).read_text("utf-8"))

    def write_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, path = FileSystem.from_uri(uri)
        attempt_id = uuid.uuid4().hex
        shards = _build_shards(
            batches, _get_encoder(definition.value), end_id, shard_ids
        )
        for shard_index, (first_doc_id, shard) in enumerate(shards):
            file_name = f"{attempt_id}-{shard_index:05}.s8b"
            with arrow_fs.open_output_stream(f"{path}/{file_name}") as stream:
                shard.write(stream)
            yield pa.record_batch(
                {
                    "file": [file_name],
                    "first_doc_id": pa.array([first_doc_id], pa.int64()),
                    "place": [shard_index],
                    "documents": [len(shard.doc_offsets) - 1],
                    "ids": [int(shard.doc_offsets[-1])],
                }
            )

    sort_keys = ["doc_id", left("text", lit(PREFIX_LENGTH)), xxhash64("text")]
    sorted_docs = (
        documents.select(
            col("doc_id").cast("long"), text_or_empty().alias("text"), partition_salt()
        )
        .repartitionByRange(*sort_keys, "origin")
        .drop("origin")
        .sortWithinPartitions(*sort_keys)
    )
    schema = "file string, first_doc_id long, place long, documents long, ids long"
    shards = materialise(
        map_batches(sorted_docs, write_shards, schema).select("*", partition_salt())
    )
    (
        add_window_columns(shards, [], ["origin", "place"], running={"through": "ids"})
        .selectExpr(
            "file", "first_doc_id", "documents", "ids", "through - ids AS start"
        )
        .write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        .parquet(f"{folder}/manifest")
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of token files into a DataFrame with one row per document.

    The columns are ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``ids``
    (the token ids as little-endian unsigned 32-bit integers).
    """
    if not is_write_complete(spark, f"{folder}/manifest"):
        raise FileNotFoundError(f"{folder} holds no finished token files")
    uri = _resolve_uri(spark, folder)

    def read_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, path = FileSystem.from_uri(uri)
        for entry in (row for batch in batches for row in batch.to_pylist()):
            with arrow_fs.open_input_file(f"{path}/{entry['file']}") as stream:
                yield from _iter_document_batches(
                    Shard.parse(stream.read()), entry["start"]
                )

    manifest = spark.read.parquet(f"{folder}/manifest")
    num_files, num_tokens = manifest.agg(count("*"), F.sum("ids")).first()
    num_tasks = min(
        num_files,
        max(2 * get_parallelism(spark), (num_tokens or 0) // IDS_PER_READ_TASK),
    )
    entries = manifest.select("file", "start").repartition(max(num_tasks, 1))
    return map_batches(
        entries, read_shards, "doc_id long, start long, n_tokens long, ids binary"
    )


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> TextEncoder:
    """Return an encoder shared by all tasks of a Python worker, so its word cache is reused."""
    return TextEncoder(definition)


def _resolve_uri(spark: SparkSession, folder: str) -> str:
    """Return a URI for the folder that Arrow and Spark resolve to the same location."""
    filesystem, hadoop_path = resolve_path(spark, folder)
    return re.sub(
        r"^s3[an]:",
        "s3:",
        filesystem.makeQualified(hadoop_path).toUri().toASCIIString(),
    )


def _build_shards(
    batches: Iterable[pa.RecordBatch], encoder: TextEncoder, end_id: int, shard_ids: int
) -> Iterator[tuple[int | None, Shard]]:
    buffer = []
    for batch in limit_batch_bytes(batches, "text", BYTES_PER_BATCH):
        ids, offsets = encoder.encode(batch["text"])
        terminated_ids = np.insert(ids, offsets[1:], end_id)
        buffer.append(
            (batch["doc_id"].to_pylist(), np.diff(offsets) + 1, terminated_ids)
        )
        if sum(len(ids) for _, _, ids in buffer) >= shard_ids:
            yield _finalize_shard(buffer)
            buffer = []
    if buffer:
        yield _finalize_shard(buffer)


def _finalize_shard(parts: list[tuple]) -> tuple[int | None, Shard]:
    doc_ids, sizes, ids = zip(*parts)
    non_null_doc_ids = np.array(
        [doc_id for part in doc_ids for doc_id in part if doc_id is not None], np.int64
    )
    packed = simple8b.pack(np.concatenate(ids))
    return doc_ids[0][0], Shard(
        non_null_doc_ids, sizes_to_offsets(np.concatenate(sizes)), packed
    )


def _iter_document_batches(shard: Shard, start: int) -> Iterator[pa.RecordBatch]:
    sizes = np.diff(shard.doc_offsets)
    null_doc_ids = pa.nulls(len(sizes) - len(shard.doc_ids), pa.int64())
    doc_ids = pa.concat_arrays([null_doc_ids, pa.array(shard.doc_ids)])
    for doc_slice in slice_by_size(sizes, IDS_PER_BATCH):
        id_bytes = shard.ids(doc_slice.start, doc_slice.stop).view(np.uint8)
        yield pa.record_batch(
            {
                "doc_id": doc_ids[doc_slice],
                "start": start + shard.doc_offsets[doc_slice],
                "n_tokens": sizes[doc_slice],
                "ids": to_binary_array(
                    id_bytes, 4 * sizes_to_offsets(sizes[doc_slice])
                ).cast(pa.binary()),
            }
        )
