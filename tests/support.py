"""Small helpers for building inputs and comparing results."""

import math
import os
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from itertools import count
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll.operators import itemsets, lookup, many_to_many, pagerank
from tillroll.plans.warehouse.tables import PRIMARY_KEYS
from tillroll.plans.warehouse.tables import schema as stored_schema
from tillroll.schema import RAW_SCHEMAS, SALE_COLUMNS, STAR_SCHEMAS
from tillroll.sources import drop_folder
from tillroll.sources.lake import Lake

TABLE_SCHEMAS = {
    "csv_files": "file_name string, arrived_at timestamp_ntz, file_text string",
    **RAW_SCHEMAS,
    **STAR_SCHEMAS,
    **{
        f"wh_{name}": stored_schema(name)
        for name, key in PRIMARY_KEYS.items()
        if len(key) == 1
    },
    "wh_store_link": "store_id bigint, seller_id bigint, supplier_id bigint",
}


class StageMetrics(NamedTuple):
    rows_read: int
    bytes_shuffled: int


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def lowered_thresholds(spark: SparkSession) -> Iterator[None]:
    """Force small inputs through the large-data code paths: salting, chunking and shuffle joins."""
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with pytest.MonkeyPatch.context() as patch, settings(spark, conf_overrides):
        patch.setattr(lookup, "SAMPLE_SHARE", 1.0)
        patch.setattr(lookup, "MIN_ROWS_PER_SALT", 10)
        patch.setattr(many_to_many, "FEW_MATCHES", 1)
        patch.setattr(many_to_many, "MIN_MATCHES_PER_CELL", 4)
        patch.setattr(itemsets, "ITEMS_PER_CHUNK", 4)
        patch.setattr(pagerank, "NEIGHBOURS_PER_PART", 5)
        patch.setattr(drop_folder, "MIN_SHARE_BYTES", 100)
        patch.setattr(drop_folder, "RECORDS_PER_PIECE", 3)
        yield


@contextmanager
def stopped_at(table: str, write: int = 1, finished: bool = False) -> Iterator[None]:
    """Inject and expect a failure in the nth write to a lake table, after its data is written.

    Unless ``finished`` is true, remove the ``_SUCCESS`` marker so the write looks incomplete.
    """
    original_write = Lake._write
    write_counter = count(1)

    def failing_write(
        lake: Lake, name: str, df: DataFrame, output_dir: str, *args
    ) -> DataFrame:
        written_df = original_write(lake, name, df, output_dir, *args)
        if name == table and next(write_counter) == write:
            if not finished:
                Path(output_dir, "_SUCCESS").unlink()
            raise RuntimeError("stopped by the test")
        return written_df

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the"
    ):
        patch.setattr(Lake, "_write", failing_write)
        yield


@contextmanager
def counted_work(spark: SparkSession) -> Iterator[list[StageMetrics]]:
    """Yield a list that is filled on exit with metrics for each Spark stage run in the block."""
    jvm_context = spark.sparkContext._jsc.sc()
    first_stage_id = jvm_context.dagScheduler().nextStageId()
    stage_metrics = []
    yield stage_metrics
    jvm_context.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, jvm_context.dagScheduler().nextStageId()):
        if spark.sparkContext.statusTracker().getStageInfo(stage_id):
            attempt = jvm_context.statusStore().lastStageAttempt(stage_id)
            stage_metrics.append(
                StageMetrics(attempt.inputRecords(), attempt.shuffleWriteBytes())
            )


def create_df(spark: SparkSession, schema: str, rows: Sequence[tuple]) -> DataFrame:
    pa_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(pa_schema.names, row)) for row in rows], pa_schema
    )
    return spark.createDataFrame(table)


def table(column_names: str, *rows: tuple) -> list[dict]:
    """Build row dicts for ``write_tables`` from space-separated column names and value tuples."""
    return [dict(zip(column_names.split(), row)) for row in rows]


def build_sales_csv(*sales: dict) -> str:
    """Return the sales as well-formed CSV text, leaving omitted columns empty."""
    records = (
        ",".join(str(sale.get(name, "")) for name in SALE_COLUMNS) for sale in sales
    )
    return "\n".join([",".join(SALE_COLUMNS), *records]) + "\n"


def write_files(output_dir: Path, file_contents: Mapping[str, str]) -> str:
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, text in file_contents.items():
        (output_dir / name).write_bytes(text.encode())
    return str(output_dir)


def write_landing_files(
    landing_dir: Path, epoch_day: int, file_contents: dict[str, str]
) -> str:
    write_files(landing_dir, file_contents)
    for name in file_contents:
        os.utime(landing_dir / name, (epoch_day * 86_400, epoch_day * 86_400))
    return str(landing_dir)


def reference_parse_csv(text: str) -> list[list[str | None]]:
    """Parse CSV text with a regex-free reference implementation of the dialect."""
    text = text.removeprefix("\ufeff")
    records = []
    record = []
    pos = 0
    while pos <= len(text):
        field = None
        if text.startswith('"', pos):
            field, pos = "", pos + 1
            while pos < len(text) and (text[pos] != '"' or text.startswith('""', pos)):
                field += text[pos]
                pos += 2 if text[pos] == '"' else 1
            pos = min(pos + 1, len(text))
        while pos < len(text) and not text.startswith((",", "\n", "\r\n"), pos):
            field, pos = (field or "") + text[pos], pos + 1
        record.append(field)
        if not text.startswith(",", pos):
            records = records + [record] * (record != [None])
            record = []
        pos += 2 if text.startswith("\r\n", pos) else 1
    return records


def arrow_schema(table_name: str) -> pa.Schema:
    with duckdb.connect() as conn:
        conn.sql(
            f"CREATE TABLE shape ({TABLE_SCHEMAS[table_name].replace('_ntz', '')})"
        )
        return conn.sql("FROM shape").to_arrow_table().schema


def write_tables(output_dir: Path, **tables: list[dict]) -> str:
    """Write every input table as Parquet. Omitted tables are empty and omitted columns are null."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            to_arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def append_parquet_file(base_dir: Path, table_name: str, rows: list[dict]) -> str:
    """Append the rows to a table directory as a new Parquet part file."""
    table_dir = base_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    pq.write_table(
        to_arrow_table(table_name, rows), table_dir / f"part-{part_number}.parquet"
    )
    return str(base_dir)


def to_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Convert rows to Arrow using the table's schema, with defaults for non-nullable columns."""
    default_time = datetime(2024, 6, 1, 12)
    defaults = {
        "source_file": "a.csv",
        "loaded_at": default_time,
        "arrived_at": default_time,
    }
    records = [
        {"row_id": row_id, **defaults, **row}
        for row_id, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(records, arrow_schema(table_name))


def run_sql(source_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            conn.sql(f"CREATE VIEW {name} AS FROM '{source_dir}/{name}.parquet'")
        return conn.sql(query).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as sorted tuples, comparing floats last so rounding errors don't reorder rows."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    is_float = [pa.types.is_floating(field.type) for field in table.schema]
    rows = zip(*(column.to_pylist() for column in table.columns))
    sort_indices = sorted(range(len(is_float)), key=is_float.__getitem__)
    return sorted(
        rows, key=lambda row: [(row[i] is not None, row[i]) for i in sort_indices]
    )


def sort_rows(rows) -> list[tuple]:
    """Sort rows in the same order as ``collect_sorted_rows``, provided they contain no floats."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and tiny float differences."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected)
    ):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _is_close(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other
