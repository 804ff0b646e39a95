"""The scheduled pipeline from the drop folder to the monthly report, plus table compaction."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tillroll.functions.parsing import declared
from tillroll.operators.tables import create_empty_df
from tillroll.plans.incremental import loads
from tillroll.plans.ingest.resumable_load import compute_arrival_cutoffs, load_new_files
from tillroll.plans.star.build import validate_sales_totals
from tillroll.schema import SALE_RECORD, STAR_SCHEMAS
from tillroll.sources.drop_folder import read_drop_folder
from tillroll.sources.intake import Intake, get_min_time_per_file
from tillroll.sources.lake import Footprint, Lake
from tillroll.workspace import materialise, run_concurrently, temporary_steps

TARGET_FILE_BYTES = 256 << 20

_STAGES = {"fact_sales": loads.append_to_star, loads.REPORT_TABLE: loads.add_to_months}


@temporary_steps()
def refresh_once(files: DataFrame, lake: Lake, until: str | None = None) -> None:
    """Ingest new files, then apply unprocessed raw rows to the star schema and monthly report.

    Each stage tracks progress in its own ledger, so it resumes independently after any failure.
    """
    load_new_files(files, lake, until)
    raw_df = lake.read("staged_sales")
    file_times_df = materialise(get_min_time_per_file(raw_df))

    def run_stage(table: str) -> None:
        apply_load = _STAGES[table]
        intake = Intake(lake, table)
        intake.apply_new(
            raw_df,
            lambda new_df, load: apply_load(lake, _cast_numeric_columns(new_df), load),
            file_times_df,
        )

    run_concurrently(
        lake.spark, {table: partial(run_stage, table) for table in _STAGES}
    )


def daily_refresh(
    spark: SparkSession, source: str, output: str | None = None, runs: int = 3
) -> DataFrame:
    """Ingest new files and apply each sale exactly once to the star schema and monthly report.

    Use the same ``output`` for every scheduled run. A backlog is processed in ``runs`` batches.
    Fails if the fact table's row count or revenue differs from the raw table's. Returns the stored
    report with each month's fact count.
    """
    files = read_drop_folder(spark, source)
    lake = Lake.for_output(spark, output, "daily_refresh")
    missing_tables = {
        name: schema for name, schema in STAR_SCHEMAS.items() if not lake.has(name)
    }
    run_concurrently(
        spark,
        {
            name: partial(lake.swap, name, create_empty_df(spark, missing_tables[name]))
            for name in missing_tables
        },
    )
    loads.initialize_report(Intake(lake, loads.REPORT_TABLE), lake)
    for cutoff in compute_arrival_cutoffs(files, lake, runs):
        refresh_once(files, lake, cutoff)

    facts_df = lake.read("fact_sales")
    raw_df = lake.read("staged_sales")
    validate_sales_totals(
        raw_df.select(declared("sale_total_price", "revenue")), facts_df
    )
    daily_counts_df = (
        facts_df.groupBy("date_id").count().join(lake.read("dim_date"), "date_id")
    )
    monthly_counts_df = daily_counts_df.groupBy(*loads.MONTH_KEY).agg(
        F.sum("count").alias("fact_rows")
    )
    return loads.read_monthly_report(lake).join(
        monthly_counts_df, list(loads.MONTH_KEY), "left"
    )


def compact_table(
    lake: Lake, table: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Run ``Lake.compact``, append before/after file statistics to ``compactions`` and return them.

    Batches appended through this ``lake`` instance are deleted after the swap. Data written by
    earlier runs is retained for active readers and listed in ``replaced``.
    """
    before = Footprint.of(lake.read(table))
    replaced_paths = lake.compact(table, target_bytes)
    lake.remove_own_merged_batches(table)
    after = Footprint.of(lake.read(table))
    metrics = {
        "files_before": before.files,
        "bytes_before": before.bytes,
        "files_after": after.files,
        "bytes_after": after.bytes,
    }
    report_df = lake.spark.range(1, numPartitions=1).select(
        lit(table).alias("table_name"),
        *(lit(value).cast("bigint").alias(name) for name, value in metrics.items()),
        lit(replaced_paths).cast("array<string>").alias("replaced"),
    )
    return lake.append("compactions", report_df)


def table_compaction(
    spark: SparkSession, source: str, table: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact the small files left by appends to a table in the ``source`` lake, in place.

    Preserves all rows and the record of applied loads. Returns file and byte counts before and
    after compaction, and the folders that can be deleted once they have no active readers.
    """
    return compact_table(Lake(spark, source), table, target_bytes)


def _cast_numeric_columns(raw_df: DataFrame) -> DataFrame:
    return raw_df.withColumns(
        {field.name: declared(field.name) for field in SALE_RECORD if field.is_number}
    )
