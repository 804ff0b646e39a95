"""Validate incoming files against the sale record schema before loading."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, size

from tillroll.functions.csv import count_fields
from tillroll.schema import SALE_COLUMNS
from tillroll.sources.drop_folder import IS_CSV, split_into_chunks, read_drop_folder

EXPECTED_HEADER = f"array({', '.join(map(repr, SALE_COLUMNS))})"

_IS_KNOWN_COLUMN = f"coalesce(name IN ({', '.join(map(repr, SALE_COLUMNS))}), false)"
_HEADER_CHECKS = {
    "header_count": "size(header)",
    "missing_count": f"size(array_except({EXPECTED_HEADER}, header))",
    "unknown_count": f"size(filter(header, name -> NOT {_IS_KNOWN_COLUMN}))",
    "repeated_count": f"""
        size(array_distinct(filter(
            header, (name, place) -> {_IS_KNOWN_COLUMN} AND array_position(header, name) <= place)))
    """,
    "as_expected": f"header = {EXPECTED_HEADER}",
}

REJECTION_REASON = """
    CASE WHEN unknown_count > 0 THEN 'unknown_column'
         WHEN repeated_count > 0 THEN 'repeated_column'
         WHEN malformed_count > 0 THEN 'wrong_field_count' END
"""


def add_validation_results(
    chunks: DataFrame, field_count: Callable[[Column], Column] = count_fields
) -> DataFrame:
    """Add header check results and total and malformed record counts to each chunk."""
    malformed_records = F.filter(
        "records", lambda record: field_count(record) != size("header")
    )
    header_checks = {
        name: expr(check_sql) for name, check_sql in _HEADER_CHECKS.items()
    }
    counts = {
        "record_count": size("records"),
        "malformed_count": size(malformed_records),
    }
    return chunks.withColumns(header_checks | counts)


def summarize_file_validation(validated_chunks: DataFrame) -> DataFrame:
    """Aggregate the output of ``add_validation_results`` per file, with record and chunk counts."""
    return validated_chunks.groupBy("file_name", *_HEADER_CHECKS).agg(
        F.sum("record_count").alias("record_count"),
        F.sum("malformed_count").alias("malformed_count"),
        count("*").alias("pieces"),
    )


def csv_header_check(spark: SparkSession, source: str) -> DataFrame:
    """Report each CSV file's header drift and malformed records, without loading anything."""
    files = read_drop_folder(spark, source).filter(IS_CSV)
    return summarize_file_validation(
        add_validation_results(split_into_chunks(files))
    ).drop("pieces")
