"""Handle files in a plain folder that Spark's readers silently skip.

Spark skips empty files and files whose names start with ``_`` or ``.``. An export with such a name
is copied to a separate folder under a visible name and read from there.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import substring_index

from tillroll.sources.filesystem import escape_glob, resolve_path, get_input_files

HIDDEN_COPY_PREFIX = "revealed-"


def copy_hidden_csv_files(spark: SparkSession, folder: str, target_folder: str) -> bool:
    """Copy hidden CSV files not yet in ``target_folder``; return whether ``folder`` has any."""
    source_fs, _ = resolve_path(spark, folder)
    csv_statuses = [
        status
        for status in _iter_hidden_files(spark, folder)
        if _is_nonempty_csv(status)
    ]
    for status in csv_statuses:
        target_fs, target_path = resolve_path(
            spark, f"{target_folder}/{HIDDEN_COPY_PREFIX}{status.getPath().getName()}"
        )
        if not target_fs.exists(target_path):
            _, temp_path = resolve_path(spark, f"{target_folder}/_copying")
            file_util = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil")
            file_util.copy(
                source_fs,
                status.getPath(),
                target_fs,
                temp_path,
                False,
                target_fs.getConf(),
            )
            target_fs.setTimes(temp_path, status.getModificationTime(), -1)
            target_fs.rename(temp_path, target_path)
    return bool(csv_statuses)


def find_skipped_files(
    spark: SparkSession, folder: str, scan_df: DataFrame
) -> DataFrame | None:
    """Return ``file_name`` and ``arrived_at`` of skipped files, except non-empty hidden CSVs."""
    statuses = [
        status
        for status in _iter_hidden_files(spark, folder)
        if not _is_nonempty_csv(status)
    ]
    input_files = get_input_files(scan_df)
    if input_files.size() > scan_df.count():
        filesystem, _ = resolve_path(spark, folder)
        string_encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
        file_uris = spark._jsparkSession.createDataset(input_files, string_encoder)
        empty_files = (
            DataFrame(file_uris.toDF(), spark)
            .selectExpr(
                "url_decode(replace(substring_index(value, '/', -1), '+', '%2B'))"
            )
            .subtract(scan_df.select(substring_index("path", "/", -1)))
        )
        paths = (
            resolve_path(spark, f"{folder}/{name}")[1]
            for (name,) in empty_files.collect()
        )
        statuses += map(filesystem.getFileStatus, paths)
    if not statuses:
        return None
    file_names = [status.getPath().getName() for status in statuses]
    modification_times = [status.getModificationTime() for status in statuses]
    return spark.createDataFrame(
        pa.table({"file_name": file_names, "time": modification_times})
    ).selectExpr(
        "file_name", "cast(timestamp_millis(time) AS timestamp_ntz) AS arrived_at"
    )


def _iter_hidden_files(spark: SparkSession, folder: str) -> Iterator:
    filesystem, pattern = resolve_path(spark, f"{escape_glob(folder)}/[_.]*")
    return (
        status for status in filesystem.globStatus(pattern) or [] if status.isFile()
    )


def _is_nonempty_csv(status) -> bool:
    return status.getLen() > 0 and status.getPath().getName().endswith(".csv")
