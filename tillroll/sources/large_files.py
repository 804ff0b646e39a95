"""Read CSV files that are too large for a single task.

Spark splits large files at line breaks, but whether a line break is inside a quoted field depends
on the preceding text. Each block of lines is therefore parsed twice: once assuming it starts
outside quotes, and once inside. A window over these summaries, a few bytes per block, resolves the
actual quote state. Records that span block boundaries are then reassembled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    lag,
    lead,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
)

from tillroll.functions.csv import split_records
from tillroll.functions.text import to_byte_string
from tillroll.sources.filesystem import escape_glob
from tillroll.workspace import materialise

LINES_PER_BLOCK = 1_000

_BLOCK_KEY = ["file_name", "block"]
# Keep row groups small: Spark reads thousands of their rows at once, and each row is a whole block.
_SMALL_ROW_GROUP_OPTIONS = {"parquet.block.row.count.limit": 20}


def read_records(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return arrays of complete ``records`` with their ``file_name`` and ``records_before`` offset.

    The header counts as a file's first record.
    """
    summary_columns = {
        "if_outside": _summarise_block(lit(False)),
        "if_inside": _summarise_block(lit(True)),
    }
    blocks = materialise(
        _read_line_blocks(spark, paths).withColumns(summary_columns),
        **_SMALL_ROW_GROUP_OPTIONS,
    )
    resolved_blocks = blocks.join(
        materialise(_resolve_block_start_states(blocks.drop("text"))), _BLOCK_KEY
    )
    runs = materialise(
        resolved_blocks.withColumn(
            "text", expr("if(lacks_break, left(text, length(text) - 1), text)")
        )
        .withColumn("records", _split_block(col("starts_inside")))
        .selectExpr(
            *_BLOCK_KEY,
            "records_before",
            "if(starts_inside, substring(records[0], 2), NULL) AS continuation",
            "slice(records, 1 + int(starts_inside), size(records)) AS records",
        ),
        **_SMALL_ROW_GROUP_OPTIONS,
    )
    return _merge_split_records(runs)


def read_numbered_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return each ``line`` with its ``file_name``, ``file_bytes`` and zero-based ``number``.

    Lines have one character per byte, as produced by ``to_byte_string``.
    """
    blocks = materialise(_read_line_blocks(spark, paths), **_SMALL_ROW_GROUP_OPTIONS)
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("block")
    )
    line_offsets = materialise(
        blocks.select(
            *_BLOCK_KEY, (cumulative_lines - col("lines")).alias("lines_before")
        )
    )
    return (
        blocks.join(line_offsets, _BLOCK_KEY)
        .withColumn("text", to_byte_string("text"))
        .selectExpr(
            "*", "posexplode(slice(split(text, '\\n'), 1, int(lines))) AS (place, line)"
        )
        .selectExpr("file_name", "file_bytes", "lines_before + place AS number", "line")
    )


def _read_line_blocks(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read the files as newline-terminated blocks of ``text``; ``block`` sorts in file order."""
    lines = spark.read.text(
        [escape_glob(path) for path in paths], lineSep="\n"
    ).selectExpr(
        "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
        "_metadata.file_size AS file_bytes",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS place",
        "concat(value, '\\n') AS line",
    )
    block_id = expr(f"struct(split, place div {LINES_PER_BLOCK} AS part) AS block")
    blocks = lines.groupBy("file_name", "file_bytes", block_id).agg(
        _concat_ordered("line", "place", "text"), count("*").alias("lines")
    )
    return blocks.withColumn("block_bytes", octet_length("text"))


def _split_block(starts_in_quotes: Column) -> Column:
    """Split a block into records. The added newline stops a leading U+FEFF being read as a BOM."""
    return split_records(concat(when(starts_in_quotes, '"').otherwise("\n"), "text"))


def _summarise_block(starts_in_quotes: Column) -> Column:
    """Return the number of records that start in the block and whether it ends inside quotes."""
    records = _split_block(starts_in_quotes)
    last_record = coalesce(try_element_at(records, lit(-1)), lit(""))
    started_count = size(records) - starts_in_quotes.cast("int")
    return struct(
        started_count.alias("begun"), last_record.endswith("\n").alias("ends_inside")
    )


def _resolve_block_start_states(block_summaries: DataFrame) -> DataFrame:
    """Resolve each block's initial quote state, windowing over small summary rows without text.

    A block with the same end state under both assumptions acts as an anchor. Each later block
    preserves or toggles the state, so counting the toggles since the last anchor is sufficient.
    """
    file_window = Window.partitionBy("file_name")
    running_window = file_window.orderBy("block")
    anchor_window = Window.partitionBy("file_name", "settled").orderBy("block")
    is_anchor = expr("if_outside.ends_inside = if_inside.ends_inside")
    toggle_count = count_if("if_outside.ends_inside").over(anchor_window)
    started_count = expr("if(starts_inside, if_inside.begun, if_outside.begun)")
    # Modulo 3 ignores the three-byte BOM Spark strips, leaving any newline added to the last line.
    added_bytes = pmod(F.sum("block_bytes").over(file_window) - col("file_bytes"), 3)
    is_last_block = lead("block").over(running_window).isNull()
    return (
        block_summaries.withColumn("settled", count_if(is_anchor).over(running_window))
        .withColumn("ends_inside", toggle_count % 2 == 1)
        .withColumn(
            "starts_inside", lag("ends_inside", default=False).over(running_window)
        )
        .select(
            *_BLOCK_KEY,
            "starts_inside",
            (F.sum(started_count).over(running_window) - started_count).alias(
                "records_before"
            ),
            (is_last_block & (added_bytes == 1)).alias("lacks_break"),
        )
    )


def _merge_split_records(runs: DataFrame) -> DataFrame:
    """Append the continuations from subsequent blocks to each block's last record."""
    continuations = materialise(
        runs.filter("continuation IS NOT NULL")
        .groupBy("file_name", col("records_before").alias("last_record"))
        .agg(_concat_ordered("continuation", "block", "rest"))
    )
    merged_expr = (
        "slice(records, 1, size(records) - 1) || array(element_at(records, -1) || rest)"
    )
    return (
        runs.filter("size(records) > 0")
        .withColumn("last_record", expr("records_before + size(records)"))
        .join(continuations, ["file_name", "last_record"], "left")
        .selectExpr(
            "file_name",
            "records_before",
            f"if(rest IS NULL, records, {merged_expr}) AS records",
        )
    )


def _concat_ordered(text_column: str, order: str, name: str) -> Column:
    return array_join(
        sort_array(collect_list(struct(order, text_column)))[text_column], ""
    ).alias(name)
