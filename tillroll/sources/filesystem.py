"""Hadoop FileSystem helpers for paths on HDFS, an object store or a mounted disk."""

import re
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    # Looking up the fully qualified class name takes one JVM call instead of one per package.
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = resolve_path(spark, path)
    return filesystem.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = resolve_path(spark, path)
    return filesystem.isFile(hadoop_path)


def is_same_folder(spark: SparkSession, left: str, right: str) -> bool:
    """Return whether two paths resolve to the same fully qualified path."""
    resolved = (resolve_path(spark, str(path)) for path in (left, right))
    return (
        len(
            {filesystem.makeQualified(path).toString() for filesystem, path in resolved}
        )
        == 1
    )


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{folder}/_SUCCESS")


def glob_paths(spark: SparkSession, pattern: str) -> list[PurePosixPath]:
    """List the files and folders matching a glob pattern, without URI scheme or authority."""
    filesystem, hadoop_path = resolve_path(spark, pattern)
    statuses = filesystem.globStatus(hadoop_path) or []
    return [PurePosixPath(status.getPath().toUri().getPath()) for status in statuses]


def list_completed_subfolders(
    spark: SparkSession, folder: str, prefix: str
) -> list[str]:
    """List the fully written subfolders that start with ``prefix``, with the prefix removed."""
    markers = glob_paths(spark, f"{folder}/{prefix}*/_SUCCESS")
    return [marker.parent.name.removeprefix(prefix) for marker in markers]


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, or return None if it does not exist."""
    filesystem, hadoop_path = resolve_path(spark, path)
    if not filesystem.exists(hadoop_path):
        return None
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_file(spark: SparkSession, path: str, text: str = "") -> None:
    filesystem, hadoop_path = resolve_path(spark, path)
    stream = filesystem.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def get_input_files(df: DataFrame):
    """Return the DataFrame's input file URIs as a Scala sequence that stays in the JVM."""
    return df.sparkSession._jvm.scala.Predef.genericWrapArray(
        df._jdf.inputFiles()
    ).toVector()
