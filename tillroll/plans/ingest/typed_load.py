"""Permissive CSV load: fields are mapped by position, and no record is rejected."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from tillroll.errors import require_equal
from tillroll.functions.parsing import parse_value_sql
from tillroll.schema import LOADER_COLUMNS, SALE_COLUMNS, SALE_RECORD
from tillroll.sources.drop_folder import (
    parse_records,
    split_into_chunks,
    read_drop_folder,
    require_csv_files,
)
from tillroll.sources.lake import Lake

log = logging.getLogger(__name__)


def parse_typed_rows(chunks: DataFrame) -> DataFrame:
    """Parse records and cast numeric columns; empty, missing and unparseable fields become null."""
    column_exprs = []
    for index, column in enumerate(SALE_RECORD):
        field = f"get(fields, {index})"
        value = (
            parse_value_sql(field, column.type)
            if column.is_number
            else f"nullif({field}, '')"
        )
        column_exprs.append(f"{value} AS {column.name}")
    return parse_records(chunks).selectExpr(*LOADER_COLUMNS, *column_exprs)


def load_typed(files: DataFrame, lake: Lake) -> DataFrame:
    """Overwrite the ``flat_sales`` table, verify its row count and return it."""
    observation = Observation()
    rows = parse_typed_rows(split_into_chunks(require_csv_files(files)))
    flat_sales = lake.replace(
        "flat_sales", rows.observe(observation, count("*").alias("rows"))
    )
    require_equal("rows of the raw table", observation.get["rows"], flat_sales.count())
    log.info("loaded %d rows into flat_sales", observation.get["rows"])
    return flat_sales


def csv_load_typed(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load a drop folder into the star's raw table, casting numbers and verifying the row count."""
    lake = Lake.for_output(spark, output, "csv_load_typed")
    raw = load_typed(read_drop_folder(spark, source), lake)
    return raw.selectExpr("source_file AS file_name", *SALE_COLUMNS)
