"""Read the drop folder where shops deliver their CSV exports.

Two layouts are supported. A plain folder holds the files themselves. A packed folder stores them
as rows of a ``csv_files`` table, which scales better to millions of small files. Both are read as
one row per file: ``file_name``, ``arrived_at``, ``file_text`` and ``file_bytes``. A plain file
that is too large for one row has a ``file_path`` instead of the last two, and is read in parallel.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count,
    expr,
    get,
    lit,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    spark_partition_id,
    substr,
)

from tillroll.functions.csv import split_fields, split_records
from tillroll.functions.text import to_byte_string
from tillroll.operators.lookup import estimate_size_bytes, join_lookup
from tillroll.operators.tables import union_by_name
from tillroll.sources.filesystem import exists, resolve_path
from tillroll.sources.lake import Lake
from tillroll.sources.large_files import read_numbered_lines, read_records
from tillroll.sources.skipped_files import (
    HIDDEN_COPY_PREFIX,
    find_skipped_files,
    copy_hidden_csv_files,
)
from tillroll.workspace import new_scratch_path, materialise, get_parallelism

PACKED_TABLE = "csv_files"
IS_CSV = "endswith(file_name, '.csv')"

MAX_WHOLE_FILE_BYTES = 128 << 20
# Data is only repartitioned when it exceeds both this size and the average bytes per task.
MIN_SHARE_BYTES = 1 << 20
RECORDS_PER_PIECE = 1_000
# Upper bound on the size of a single string value.
MAX_CELL_BYTES = 1 << 31
# Spark's size estimate exceeds this when the actual size is unknown.
MAX_KNOWN_BYTES = 1 << 56


def is_packed(spark: SparkSession, folder: str) -> bool:
    return exists(spark, Lake(spark, folder).path(PACKED_TABLE))


def read_drop_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file in the folder, regardless of file name."""
    if is_packed(spark, folder):
        return normalise_packed_files(Lake(spark, folder).read(PACKED_TABLE))
    folder = str(folder)
    scratch_folder = new_scratch_path(spark, "hidden")
    binary_df = spark.read.load(folder, "binaryFile")
    file_dfs = [decode_binary_files(binary_df)]
    if copy_hidden_csv_files(spark, folder, scratch_folder):
        filesystem, hadoop_path = resolve_path(spark, scratch_folder)
        filesystem.deleteOnExit(hadoop_path)
        file_dfs.append(
            decode_hidden_file_copies(spark.read.load(scratch_folder, "binaryFile"))
        )
    if (skipped_df := find_skipped_files(spark, folder, binary_df)) is not None:
        file_dfs.append(
            normalise_packed_files(skipped_df.withColumn("file_text", lit("")))
        )
    return union_by_name(file_dfs)


def normalise_packed_files(table: DataFrame) -> DataFrame:
    return table.selectExpr(
        "file_name",
        "arrived_at",
        "file_text",
        "bigint(coalesce(octet_length(file_text), 0)) AS file_bytes",
        "string(NULL) AS file_path",
    )


def decode_binary_files(binary_df: DataFrame) -> DataFrame:
    """Decode ``binaryFile`` rows as UTF-8, using the modification time as the arrival time."""
    metadata_exprs = (
        "substring_index(path, '/', -1) AS file_name",
        "cast(modificationTime AS timestamp_ntz) AS arrived_at",
    )
    fits_in_row = col("length") <= MAX_WHOLE_FILE_BYTES
    inline_df = binary_df.filter(fits_in_row).selectExpr(
        *metadata_exprs, "string(content) AS file_text", "length AS file_bytes"
    )
    return union_by_name(
        [
            inline_df,
            binary_df.filter(~fits_in_row).selectExpr(
                *metadata_exprs, "path AS file_path"
            ),
        ]
    )


def decode_hidden_file_copies(binary_df: DataFrame) -> DataFrame:
    """Apply ``decode_binary_files`` to copies of hidden files and restore their original names."""
    original_name = substr("file_name", lit(len(HIDDEN_COPY_PREFIX) + 1))
    return decode_binary_files(binary_df).withColumn("file_name", original_name)


def require_csv_files(files_df: DataFrame) -> DataFrame:
    """Filter to ``*.csv`` files. Raise if there are none, as the load would empty its table."""
    csv_df = files_df.filter(IS_CSV)
    if csv_df.isEmpty():
        raise FileNotFoundError(
            "the drop folder holds no file whose name ends in '.csv'"
        )
    return csv_df


def split_into_chunks(files_df: DataFrame) -> DataFrame:
    """Split files into chunks of data records, each with its file's header.

    Each row has ``file_name``, ``arrived_at``, the ``header`` column names, unparsed ``records``
    and ``records_before``, the number of data records in the file's earlier chunks. Every file has
    at least one chunk. Most files become a single chunk in the scan task, without a shuffle.
    Only skewed data is repartitioned: very large files by chunk, and whole files if the scan puts
    too many in one partition. If the estimated bytes per task reach the maximum size of a string
    value, no single row can cause a straggler, so file size statistics are not collected.
    """
    num_tasks = get_parallelism(files_df.sparkSession)
    if num_tasks * MAX_CELL_BYTES <= estimate_size_bytes(files_df) <= MAX_KNOWN_BYTES:
        inline_chunks_df = _split_header_and_records(
            files_df.filter("file_path IS NULL")
        )
        paths = _collect_paths(files_df)
        return (
            union_by_name([inline_chunks_df, _read_chunks_from_paths(files_df, paths)])
            if paths
            else inline_chunks_df
        )

    partition_stats_df = files_df.groupBy(spark_partition_id()).agg(
        F.sum("file_bytes").alias("bytes"),
        F.max("file_bytes").alias("largest"),
        count("file_path").alias("paths"),
    )
    agg_exprs = ("sum(bytes)", "max(largest)", "max(bytes - largest)", "sum(paths)")
    total_bytes, max_file_bytes, max_remaining_bytes, paths = (
        partition_stats_df.selectExpr(*agg_exprs).fillna(0).first()
    )

    bytes_per_task = max(MIN_SHARE_BYTES, total_bytes // num_tasks)
    is_large = col("file_bytes") > bytes_per_task
    small_df = (
        files_df.filter(~is_large)
        if paths or max_file_bytes > bytes_per_task
        else files_df
    )
    chunk_dfs = [
        _split_header_and_records(
            small_df.repartition(num_tasks, "file_name")
            if max_remaining_bytes > 2 * bytes_per_task
            else small_df
        )
    ]
    if max_file_bytes > bytes_per_task:
        chunked_df = _chunk_records(
            _split_header_and_records(files_df.filter(is_large))
        )
        chunk_dfs.append(
            chunked_df.repartition(num_tasks, "file_name", "records_before")
        )
    if paths:
        chunk_dfs.append(_read_chunks_from_paths(files_df, _collect_paths(files_df)))
    return union_by_name(chunk_dfs)


def compute_fingerprints(files_df: DataFrame) -> DataFrame:
    """Return each file's name, arrival time and a ``fingerprint`` identifying its exact content.

    The fingerprint combines the file size with hashes of its numbered lines, so no single task
    needs the whole file. The size accounts for a byte-order mark and a trailing newline, which
    are not part of any line.
    """
    metadata_cols = ["file_name", "arrived_at", "file_bytes"]
    text_without_bom = regexp_replace(
        to_byte_string("file_text"), r"\A\xEF\xBB\xBF", ""
    )
    lines = regexp_extract_all(text_without_bom, lit(r"(?!\z)([^\n]*+)\n?"), 1)
    inline_df = files_df.filter("file_path IS NULL")
    line_dfs = [
        inline_df.select(
            *metadata_cols, posexplode_outer(lines).alias("number", "line")
        )
    ]
    if paths := _collect_paths(files_df):
        large_file_lines_df = read_numbered_lines(files_df.sparkSession, paths)
        line_dfs += [
            large_file_lines_df,
            files_df.filter("file_path IS NOT NULL").select("file_name", "arrived_at"),
        ]
    checksum_exprs = (
        f"bit_xor(if(line IS NULL, 0, xxhash64({seed}, bigint(number), line)))"
        for seed in range(2)
    )
    fingerprint = expr(
        f"concat_ws(' ', max(file_bytes), {', '.join(checksum_exprs)}) AS fingerprint"
    )
    arrived_at = F.max("arrived_at").alias("arrived_at")
    return union_by_name(line_dfs).groupBy("file_name").agg(arrived_at, fingerprint)


def parse_records(chunks_df: DataFrame, *keep: str) -> DataFrame:
    """Apply ``explode_records`` and parse each record into ``fields``."""
    return explode_records(chunks_df, *keep).withColumn(
        "fields", split_fields(col("record"))
    )


def explode_records(chunks_df: DataFrame, *keep: str) -> DataFrame:
    """Explode chunks into one row per ``record``, preceded by the raw table's loader columns.

    ``row_id`` identifies the record's position in the drop folder. It is unique, sorts in arrival
    order and is deterministic across runs, without any coordination between tasks.
    """
    # Spark infers a filter when exploding a bare column, which would parse each file twice.
    records = posexplode(coalesce("records", array())).alias("place", "record")
    return chunks_df.select(
        "file_name", "arrived_at", "records_before", *keep, records
    ).select(
        expr(
            "struct(arrived_at, file_name, records_before + place + 1 AS record) AS row_id"
        ),
        col("file_name").alias("source_file"),
        col("arrived_at").alias("loaded_at"),
        "record",
        *keep,
    )


def _collect_paths(files_df: DataFrame) -> list[str]:
    """Collect large-file paths to pass to Spark's readers; there is at most one per 128 MiB."""
    return [path for (path,) in files_df.select("file_path").dropna().collect()]


def _split_header_and_records(files_df: DataFrame) -> DataFrame:
    split_df = files_df.select(
        "file_name", "arrived_at", split_records(col("file_text")).alias("all")
    )
    return split_df.select(
        "file_name",
        "arrived_at",
        coalesce(split_fields(get("all", 0)), array()).alias("header"),
        F.slice("all", 2, array_size("all")).alias("records"),
        lit(0).cast("bigint").alias("records_before"),
    )


def _chunk_records(whole: DataFrame) -> DataFrame:
    chunks_expr = f"""
        inline(transform(
            sequence(0, greatest(size(records) - 1, 0), {RECORDS_PER_PIECE}),
            before -> struct(
                slice(records, before + 1, {RECORDS_PER_PIECE}) AS records,
                bigint(before) AS records_before)))
    """
    return whole.selectExpr("file_name", "arrived_at", "header", chunks_expr)


def _read_chunks_from_paths(files_df: DataFrame, paths: Sequence[str]) -> DataFrame:
    """Read large files by path: one empty chunk per file, plus one per block with data records."""
    blocks_df = read_records(files_df.sparkSession, paths)
    header = split_fields(get("records", 0)).alias("header")
    headers_df = materialise(
        files_df.filter("file_path IS NOT NULL")
        .join(
            blocks_df.filter("records_before = 0").select("file_name", header),
            "file_name",
            "left",
        )
        .selectExpr("file_name", "arrived_at", "coalesce(header, array()) AS header")
    )
    records_df = blocks_df.selectExpr(
        "file_name",
        "if(records_before = 0, slice(records, 2, size(records)), records) AS records",
        "greatest(records_before - 1, 0) AS records_before",
    ).filter("size(records) > 0")
    chunks_df = join_lookup(
        records_df, headers_df, ["file_name"], spread_by="records_before"
    )
    return union_by_name(
        [
            headers_df.selectExpr("*", "array() AS records", "0L AS records_before"),
            chunks_df,
        ]
    )
