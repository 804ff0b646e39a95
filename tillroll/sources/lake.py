"""A directory of Parquet tables, with writes that are safe to retry after a failure."""

import json
import logging
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillroll.errors import DataCheckError, require_equal
from tillroll.operators.lookup import estimate_size_bytes
from tillroll.schema import STAR_SCHEMAS
from tillroll.session import WIDE_ROW_SETTINGS, clone_session, unless_set
from tillroll.sources.filesystem import (
    exists,
    list_completed_subfolders,
    is_file,
    is_write_complete,
    resolve_path,
    glob_paths,
    read_text_file,
    get_input_files,
    write_text_file,
)
from tillroll.workspace import new_scratch_path

log = logging.getLogger(__name__)

BATCH_PREFIX = "batch-"
VERSION_PREFIX = "version-"
COMPACTION_METADATA_FILE = "_compaction.json"


class Footprint(NamedTuple):
    """The number and total size of the data files backing a DataFrame."""

    files: int
    bytes: int

    @classmethod
    def of(cls, df: DataFrame) -> "Footprint":
        return cls(get_input_files(df).size(), estimate_size_bytes(df))


class Lake:
    """Tables stored as ``<folder>/<name>.parquet``, so one job's output is the next one's source.

    ``append``, ``swap`` and ``compact`` write to subfolders of a table, which become visible only
    once committed. An interrupted write therefore leaves the table unchanged. If ``replace`` is
    interrupted, reads fail until the table has been replaced successfully.
    Concurrent writers to the same table are not supported.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._written: dict[str, StructType] = {}
        self._own_batches: set[str] = set()
        self._rewriting: set[str] = set()

    @classmethod
    def for_output(
        cls, spark: SparkSession, output: str | None, job_name: str
    ) -> "Lake":
        """Return the lake at ``output``, defaulting to a new one in the shared scratch folder."""
        lake = cls(spark, output or new_scratch_path(spark, job_name))
        log.info("%s writes to %s", job_name, lake.folder)
        return lake

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def tables(self) -> list[str]:
        """Return the names of all readable tables."""
        names = (path.stem for path in glob_paths(self.spark, self.path("*")))
        return sorted(filter(self.has, names))

    def has(self, name: str) -> bool:
        """Return whether the table has a committed write and is readable."""
        current_path = self._current(name)
        return not self._is_half_written(name) and (
            is_file(self.spark, current_path)
            or is_write_complete(self.spark, current_path)
            or bool(self.batches(name))
        )

    def has_batch(self, name: str, batch_id: str | int) -> bool:
        """Return whether the batch was appended since the table was last replaced or swapped."""
        if is_write_complete(self.spark, self._batch_folder(name, batch_id)):
            return True
        return str(batch_id) in self._compaction(self._current(name))["batches"]

    def batches(self, name: str) -> list[str]:
        """Return the IDs of the batches appended since the table was last replaced or swapped."""
        current_path = self._current(name)
        compacted_ids = self._compaction(current_path)["batches"]
        return [
            *compacted_ids,
            *list_completed_subfolders(self.spark, current_path, BATCH_PREFIX),
        ]

    def version(self, name: str) -> int:
        """Return the number of swaps and compactions since the table was last replaced."""
        return max(
            map(
                int,
                list_completed_subfolders(self.spark, self.path(name), VERSION_PREFIX),
            ),
            default=0,
        )

    def folders(self, name: str) -> list[str]:
        """Return the folders that directly contain the table's current data files."""
        if self._is_half_written(name):
            raise DataCheckError(
                f"{self.path(name)} is half written: run its job again"
            )
        current_path = self._current(name)
        batch_ids = list_completed_subfolders(self.spark, current_path, BATCH_PREFIX)
        retained_folders = (
            self.path(name) + folder
            for folder in self._compaction(current_path)["kept"]
        )
        return [
            current_path,
            *(f"{current_path}/{BATCH_PREFIX}{batch_id}" for batch_id in batch_ids),
            *retained_folders,
        ]

    def read(self, name: str) -> DataFrame:
        """Read the full table, including appended batches."""
        return self._scan(name, *self.folders(name))

    def read_batch(self, name: str, *batch_ids: str | int) -> DataFrame:
        """Read the given batches, with all the columns they were written with.

        Batches already merged by compaction return no rows.
        """
        folders = (self._batch_folder(name, batch_id) for batch_id in batch_ids)
        uncompacted_folders = [
            folder for folder in folders if is_write_complete(self.spark, folder)
        ]
        return (
            self.spark.read.parquet(*uncompacted_folders)
            if uncompacted_folders
            else self.read(name).limit(0)
        )

    def read_except(self, name: str, prefix: str) -> DataFrame:
        """Read the table, excluding uncompacted batches whose IDs start with ``prefix``."""
        excluded_prefix = f"{self._current(name)}/{BATCH_PREFIX}{prefix}"
        return self._scan(
            name, *(f for f in self.folders(name) if not f.startswith(excluded_prefix))
        )

    def replace(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the table and return the stored data."""
        with self.rewriting(name):
            return self._write(name, df, self.path(name), partition_by)

    @contextmanager
    def rewriting(self, *names: str) -> Iterator[None]:
        """Mark the tables as unavailable to other readers until the block exits successfully."""
        newly_marked = set(names) - self._rewriting
        for name in newly_marked:
            write_text_file(self.spark, self._warning(name))
        self._rewriting |= newly_marked
        try:
            yield
        finally:
            self._rewriting -= newly_marked
        for name in newly_marked:
            filesystem, marker_path = resolve_path(self.spark, self._warning(name))
            filesystem.delete(marker_path, False)

    def seed(self, name: str, source_lake: "Lake") -> DataFrame:
        """Copy the table from another lake if it is missing here, and return the stored data.

        The copy is written as a new version, so it is safe if both lakes resolve to one folder.
        """
        if (
            self.folder == source_lake.folder
            or self.has(name)
            or self._is_half_written(name)
        ):
            return self.read(name)
        return self.swap(name, source_lake.read(name))

    def append(
        self, name: str, df: DataFrame, batch_id: str | int | None = None
    ) -> DataFrame:
        """Append a batch and return its stored rows. Idempotent when ``batch_id`` is given.

        Returns an empty DataFrame if the batch has already been merged by compaction.
        """
        if batch_id is None:
            existing_ids = self.batches(name)
            batch_id = next(
                number for number in count(1) if str(number) not in existing_ids
            )
        folder = self._batch_folder(name, batch_id)
        if is_write_complete(self.spark, folder):
            return self.spark.read.schema(df.schema).parquet(folder)
        if self.has_batch(name, batch_id):
            return df.limit(0)
        self._own_batches.add(folder)
        return self._write(name, df, folder)

    def swap(self, name: str, df: DataFrame) -> DataFrame:
        """Atomically replace the table by writing its next version; ``df`` may read the table.

        Previous versions are retained for in-flight readers.
        """
        return self._write(name, df, self._next_version(name))

    def compact(self, name: str, target_bytes: int) -> list[str]:
        """Compact small files to about ``target_bytes`` each and return their source folders.

        Folders whose files average at least half that size are retained unchanged. The new files
        are committed only after their row count is verified, and all batch IDs are preserved.
        Each task merges its own input files, because shuffled rows take many times more space.
        """
        footprints = {
            folder: Footprint.of(self._scan(name, folder))
            for folder in self._filled(name)
        }
        to_compact = [
            path
            for path, size in footprints.items()
            if 2 * size.bytes < size.files * target_bytes
        ]
        if sum(footprints[folder].files for folder in to_compact) < 2:
            return []
        metadata = {
            "batches": self.batches(name),
            "kept": [
                path.removeprefix(self.path(name))
                for path in footprints.keys() - set(to_compact)
            ],
        }
        source_df = self._scan(name, *to_compact)
        version_path = self._next_version(name)
        reader = clone_session(
            self.spark, _scan_partition_settings(target_bytes)
        ).read.schema(source_df.schema)
        compacted_df = self._write(
            name, reader.parquet(*to_compact), version_path, (), False
        )
        require_equal(
            f"rows of {name} after compaction", source_df.count(), compacted_df.count()
        )
        write_text_file(
            self.spark,
            f"{version_path}/{COMPACTION_METADATA_FILE}",
            json.dumps(metadata),
        )
        write_text_file(self.spark, f"{version_path}/_SUCCESS")
        return to_compact

    def remove_own_merged_batches(self, name: str) -> None:
        """Delete batch folders written by this instance that the table no longer references."""
        active_folders = set(self.folders(name))
        for folder in self._own_batches - active_folders:
            if folder.startswith(f"{self.path(name)}/"):
                filesystem, batch_path = resolve_path(self.spark, folder)
                filesystem.delete(batch_path, True)
                self._own_batches.remove(folder)

    def _filled(self, name: str) -> list[str]:
        folders = self.folders(name)
        return [
            folder
            for folder in folders
            if glob_paths(self.spark, f"{folder}/*.parquet")
        ]

    def _warning(self, name: str) -> str:
        return f"{self.folder}/_{name}.unfinished"

    def _is_half_written(self, name: str) -> bool:
        return name not in self._rewriting and exists(self.spark, self._warning(name))

    def _compaction(self, version_path: str) -> dict[str, list[str]]:
        """Read a version's compaction metadata: its batch IDs and the older folders it retains."""
        metadata_json = (
            read_text_file(self.spark, f"{version_path}/{COMPACTION_METADATA_FILE}")
            if VERSION_PREFIX in version_path
            else None
        )
        return (
            json.loads(metadata_json) if metadata_json else {"batches": [], "kept": []}
        )

    def _current(self, name: str) -> str:
        version = self.version(name)
        return (
            f"{self.path(name)}/{VERSION_PREFIX}{version}"
            if version
            else self.path(name)
        )

    def _next_version(self, name: str) -> str:
        return f"{self.path(name)}/{VERSION_PREFIX}{self.version(name) + 1}"

    def _batch_folder(self, name: str, batch_id: str | int) -> str:
        if not re.fullmatch(r"[A-Za-z0-9_.-]+", str(batch_id)):
            raise ValueError(
                f"batch name {batch_id!r} may hold only letters, digits, '_', '.', '-'"
            )
        return f"{self._current(name)}/{BATCH_PREFIX}{batch_id}"

    def _write(
        self,
        name: str,
        df: DataFrame,
        folder: str,
        partition_by: Sequence[str] = (),
        mark_success: bool = True,
    ) -> DataFrame:
        with unless_set(df.sparkSession, WIDE_ROW_SETTINGS):
            (
                df.write.mode("overwrite")
                .option("partitionOverwriteMode", "static")
                .option(
                    "mapreduce.fileoutputcommitter.marksuccessfuljobs", mark_success
                )
                .partitionBy(*partition_by)
                .parquet(folder)
            )
        self._written[name] = df.schema
        return self.spark.read.schema(df.schema).parquet(folder)

    def _scan(self, name: str, *folders: str) -> DataFrame:
        """Read the folders, using the known schema if any to avoid a schema inference job."""
        schema = STAR_SCHEMAS.get(name) or self._written.get(name)
        return (self.spark.read.schema(schema) if schema else self.spark.read).parquet(
            *folders
        )


def _scan_partition_settings(max_bytes: int) -> dict[str, str]:
    """Return settings that pack any number of files into a scan partition, up to ``max_bytes``."""
    return {
        "spark.sql.files.maxPartitionBytes": str(max_bytes),
        "spark.sql.files.openCostInBytes": "0",
        "spark.sql.files.minPartitionNum": "1",
        "spark.sql.files.maxPartitionNum": str(2**31 - 1),
    }
