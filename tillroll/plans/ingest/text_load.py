"""Strict CSV load: fields are mapped by header name, and each file is loaded in full or rejected."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, size, transform

from tillroll.functions.csv import split_fields
from tillroll.operators.lookup import join_lookup
from tillroll.plans.ingest.file_checks import (
    EXPECTED_HEADER,
    REJECTION_REASON,
    summarize_file_validation,
    add_validation_results,
)
from tillroll.schema import LOADER_COLUMNS, SALE_COLUMNS
from tillroll.sources.drop_folder import (
    IS_CSV,
    split_into_chunks,
    explode_records,
    read_drop_folder,
)
from tillroll.sources.lake import Lake
from tillroll.workspace import materialise, temporary_steps


def parse_and_validate(files: DataFrame) -> DataFrame:
    """Split files into chunks, parse their records into fields and add validation results.

    The result is materialised so that parsing runs only once. Rejected files and accepted rows are
    both derived from it, each reading only the columns it needs.
    """
    parsed_chunks = split_into_chunks(files).withColumn(
        "records", transform("records", split_fields)
    )
    return materialise(add_validation_results(parsed_chunks, size))


def refused_files(chunks: DataFrame) -> DataFrame:
    """Return the files that fail validation, with the rejection ``reason``."""
    return (
        summarize_file_validation(chunks)
        .selectExpr(
            "file_name", f"{REJECTION_REASON} AS reason", "record_count", "pieces"
        )
        .filter("reason IS NOT NULL")
    )


def get_accepted_rows(chunks: DataFrame, rejected_files: DataFrame) -> DataFrame:
    """Return the records of all files not in ``rejected_files`` as string-typed staging rows.

    Single-chunk files are filtered on their own validation results, without a join. The anti join
    is only needed for multi-chunk files, where one invalid chunk rejects the others, and only the
    very largest files are split.
    """
    rejected_multi_chunk_files = rejected_files.filter("pieces > 1").select("file_name")
    if not rejected_multi_chunk_files.isEmpty():
        chunks = join_lookup(
            chunks,
            rejected_multi_chunk_files,
            ["file_name"],
            "left_anti",
            spread_by="records_before",
        )
    field_indices = (
        f"transform({EXPECTED_HEADER}, name -> int(array_position(header, name)) - 1)"
    )
    accepted_chunks = chunks.filter(f"{REJECTION_REASON} IS NULL").withColumn(
        "slots", expr(field_indices)
    )
    column_exprs = (
        f"get(record, slots[{index}]) AS {name}"
        for index, name in enumerate(SALE_COLUMNS)
    )
    return explode_records(accepted_chunks, "slots").selectExpr(
        *LOADER_COLUMNS, *column_exprs
    )


@temporary_steps()
def load_as_text(files: DataFrame, lake: Lake) -> DataFrame:
    """Overwrite the ``staged_sales`` and ``refused_files`` tables and return ``staged_sales``."""
    chunks = parse_and_validate(files.filter(IS_CSV))
    rejected_files = lake.replace("refused_files", refused_files(chunks))
    return lake.replace("staged_sales", get_accepted_rows(chunks, rejected_files))


def csv_load_text(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load a drop folder into the string-typed staging table, accepting or rejecting whole files.

    A file with an unknown or duplicate header name, or with a record whose field count differs
    from the header's, is recorded in the ``refused_files`` table. The other files still load.
    """
    lake = Lake.for_output(spark, output, "csv_load_text")
    raw = load_as_text(read_drop_folder(spark, source), lake)
    return raw.selectExpr("source_file AS file_name", *SALE_COLUMNS)
