"""Resumable, batched version of the strict load, with a ledger that prevents duplicate loads.

Each run appends one batch, identified by the run number, to four tables: ``claimed_files`` records
its input files, ``refused_files`` and ``staged_sales`` store the results, and ``load_ledger``
commits the run. An interrupted run resumes with the same number and files, and skips batches it
has already written. A stream may write to the same raw table: the two writers use distinct batch
ids, and each skips files that the other has loaded.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, every, expr, lit, percentile_approx, struct

from tillroll.operators.tables import union_by_name
from tillroll.plans.ingest.text_load import (
    get_accepted_rows,
    parse_and_validate,
    refused_files,
)
from tillroll.sources.drop_folder import IS_CSV, compute_fingerprints, read_drop_folder
from tillroll.sources.lake import Lake
from tillroll.workspace import materialise, temporary_steps

WRITER_PREFIX = "resume-"


@temporary_steps()
def load_new_files(files: DataFrame, lake: Lake, until: str | None = None) -> None:
    """Process files that are not in the ledger, optionally only those that arrived by ``until``."""
    committed_runs = len(lake.batches("load_ledger"))
    if len(lake.batches("claimed_files")) > committed_runs:
        committed_runs += 1
        _finish_run(
            files,
            lake.read_batch("claimed_files", committed_runs),
            lake,
            committed_runs,
        )

    ledger = lake.read("load_ledger") if committed_runs else None
    if until is not None:
        files = files.filter(col("arrived_at") <= lit(until).cast("timestamp_ntz"))
    earliest_arrival = (
        _filter_unprocessed_files(files, ledger)
        .agg(F.min("arrived_at").cast("string"))
        .first()[0]
    )
    if earliest_arrival is None and committed_runs:
        return
    # This filter is pushed down to the scan, which avoids rereading the contents of older files.
    recent_files = files.filter(
        col("arrived_at") >= lit(earliest_arrival).cast("timestamp_ntz")
    )
    claimed_files = lake.append(
        "claimed_files",
        _classify_files(_filter_unprocessed_files(recent_files, ledger), ledger),
        committed_runs + 1,
    )
    _finish_run(recent_files, claimed_files, lake, committed_runs + 1)


def compute_arrival_cutoffs(
    files: DataFrame, lake: Lake, runs: int
) -> list[str | None]:
    """Return arrival cutoffs that split the backlog into ``runs`` batches; the last is ``None``."""
    backlog = _filter_unprocessed_files(
        files, lake.read("load_ledger") if lake.has("load_ledger") else None
    )
    quantiles = [(run + 1) / runs for run in range(runs)]
    cutoffs = backlog.agg(
        percentile_approx("arrived_at", quantiles).cast("array<string>")
    ).first()[0]
    return [*(cutoffs or [])[:-1], None]


def exclude_files_loaded_by_others(
    files: DataFrame, lake: Lake, writer_prefix: str
) -> DataFrame:
    """Filter out files that another writer has already loaded into the raw table."""
    if all(
        batch_id.startswith(writer_prefix) for batch_id in lake.batches("staged_sales")
    ):
        return files
    loaded_files = (
        lake.read_except("staged_sales", writer_prefix)
        .select("source_file", "loaded_at")
        .distinct()
    )
    join_keys = ["file_name", "arrived_at"]
    return files.join(
        materialise(loaded_files.toDF(*join_keys)), join_keys, "left_anti"
    )


def read_ledger_with_row_counts(lake: Lake) -> DataFrame:
    """Return each processed file's status and its row count in the raw table."""
    row_counts = (
        lake.read("staged_sales").groupBy(col("source_file").alias("file_name")).count()
    )
    return (
        lake.read("load_ledger")
        .join(row_counts, "file_name", "left")
        .selectExpr("file_name", "status", "coalesce(count, 0) AS stored_rows")
    )


def csv_load_resume(
    spark: SparkSession, source: str, output: str | None = None, runs: int = 2
) -> DataFrame:
    """Load new files from a drop folder and return the ledger of all processed files.

    The backlog is processed in arrival order in ``runs`` batches, so an interruption loses at most
    one batch. A file with the same content as an earlier file is recorded as a duplicate.
    """
    files = read_drop_folder(spark, source)
    lake = Lake.for_output(spark, output, "csv_load_resume")
    for cutoff in compute_arrival_cutoffs(files, lake, runs):
        load_new_files(files, lake, cutoff)
    return read_ledger_with_row_counts(lake)


def _filter_unprocessed_files(files: DataFrame, ledger: DataFrame | None) -> DataFrame:
    return files if ledger is None else files.join(ledger, "file_name", "left_anti")


def _classify_files(files: DataFrame, ledger: DataFrame | None) -> DataFrame:
    """Return each file's fingerprint and status: ignored, duplicate, or null if it is to be loaded."""
    ignored_files = files.filter(f"NOT {IS_CSV}").select("file_name", "arrived_at")
    manifest = materialise(
        union_by_name([compute_fingerprints(files.filter(IS_CSV)), ignored_files])
    )
    fingerprint_dfs = [manifest.withColumn("is_new", lit(True))]
    if ledger is not None:
        fingerprint_dfs.append(ledger.select("fingerprint", lit(False).alias("is_new")))
    originals = (
        union_by_name(fingerprint_dfs)
        .groupBy("fingerprint")
        .agg(
            F.min(struct("arrived_at", "file_name"))["file_name"].alias("file_name"),
            every("is_new").alias("is_original"),
        )
        .select("file_name", "is_original")
    )
    status = """
        CASE WHEN fingerprint IS NULL THEN 'ignored'
             WHEN is_original IS NOT TRUE THEN 'duplicate' END AS status
    """
    return manifest.join(originals, "file_name", "left").selectExpr(
        *manifest.columns, status
    )


def _finish_run(
    files: DataFrame, claimed_files: DataFrame, lake: Lake, run_id: int
) -> None:
    files_to_load = files.join(
        claimed_files.filter("status IS NULL"), "file_name", "left_semi"
    )
    chunks = parse_and_validate(
        exclude_files_loaded_by_others(files_to_load, lake, WRITER_PREFIX)
    )
    rejected_files = lake.append("refused_files", refused_files(chunks), run_id)
    lake.append(
        "staged_sales",
        get_accepted_rows(chunks, rejected_files),
        f"{WRITER_PREFIX}{run_id}",
    )
    status = expr("coalesce(status, if(reason IS NULL, 'loaded', 'refused'))")
    ledger_entries = claimed_files.join(
        rejected_files.select("file_name", "reason"), "file_name", "left"
    )
    lake.append("load_ledger", ledger_entries.withColumn("status", status), run_id)
