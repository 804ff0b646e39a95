"""Read tables and drop folders as streams, and run streaming queries over all available data."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamReader

from tillroll.errors import DataCheckError
from tillroll.operators.tables import create_empty_df, union_by_name
from tillroll.schema import LOADER_COLUMNS
from tillroll.session import unless_set
from tillroll.sources import drop_folder
from tillroll.sources.filesystem import (
    is_file,
    escape_glob,
    resolve_path,
    read_text_file,
    get_input_files,
    write_text_file,
)
from tillroll.sources.intake import Intake
from tillroll.sources.keyed_table import KeyedTable
from tillroll.sources.lake import Lake
from tillroll.sources.skipped_files import copy_hidden_csv_files
from tillroll.workspace import temporary_steps

DEFAULT_NUM_BATCHES = 3
MAX_FILES_PER_BATCH = 5_000
UPSERTS_PER_COMPACTION = 50
# By default Spark ignores files a week older than the newest, but files can arrive later than that.
MAX_FILE_AGE = "36500d"

# State is kept for every sale or customer ever seen, so store it on disk rather than on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

StoreBatch = Callable[[DataFrame, int], object]


@dataclass(frozen=True)
class Stream:
    """A stream that writes ``table`` in ``lake``, splitting a backlog into about ``batches`` batches.

    The checkpoint is stored alongside the table, so later runs with the same lake resume from it.
    """

    lake: Lake
    table: str
    batches: int = DEFAULT_NUM_BATCHES

    def follow_table(
        self, source: str, name: str, columns: Sequence[str] = ("*",)
    ) -> DataFrame:
        """Stream ``columns`` from a table in the ``source`` folder as its files arrive.

        Only committed writes are read. A single-file table would yield one batch, so its new rows
        are staged as several files. The source must be append-only: this fails if rows that were
        already processed have been deleted, or if the table was rewritten.
        """
        source_lake, table = Lake(self.lake.spark, source), name
        if is_file(source_lake.spark, source_lake.path(name)):
            source_lake, table = self._replay(source_lake, name, columns), "replay"
        snapshot_df = source_lake.read(table)
        self._require_same_table(get_input_files(snapshot_df))
        table_path = source_lake.path(table)
        relative_globs = (
            f"{folder.removeprefix(table_path)}/*.parquet".lstrip("/")
            for folder in source_lake.folders(table)
        )
        pattern = f"{escape_glob(table_path)}/{{{','.join(relative_globs)}}}"
        return (
            self._reader(snapshot_df)
            .parquet(pattern, recursiveFileLookup=True)
            .select(*columns)
        )

    def follow_drop_folder(self, folder: str) -> DataFrame:
        """Stream files from a plain or packed drop folder as they arrive."""
        spark, folder, staging_folder = (
            self.lake.spark,
            str(folder),
            self._folder("hidden"),
        )
        if drop_folder.is_packed(spark, folder):
            return drop_folder.normalise_packed_files(
                self.follow_table(folder, drop_folder.PACKED_TABLE)
            )
        filesystem, staging_path = resolve_path(spark, staging_folder)
        filesystem.mkdirs(staging_path)
        copy_hidden_csv_files(spark, folder, staging_folder)
        visible_files, hidden_files = (
            self._reader(spark.read.load(path, "binaryFile")).load(path, "binaryFile")
            for path in (folder, staging_folder)
        )
        return union_by_name(
            [
                drop_folder.decode_binary_files(visible_files),
                drop_folder.decode_hidden_file_copies(hidden_files),
            ]
        )

    def run(
        self, rows: DataFrame, store_batch: StoreBatch, mode: str = "append"
    ) -> None:
        """Call ``store_batch`` on every uncommitted micro-batch to write the table.

        If no data has ever arrived, it is called with one empty batch to create its tables.
        """
        writer = (
            rows.writeStream.outputMode(mode)
            .option("checkpointLocation", self._folder("checkpoint"))
            .trigger(availableNow=True)
            .foreachBatch(temporary_steps()(store_batch))
        )
        with unless_set(self.lake.spark, STATE_SETTINGS):
            query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
        if not self.lake.has(self.table):
            store_batch(create_empty_df(self.lake.spark, rows.schema), -1)

    def keep_current(
        self,
        aggregate_df: DataFrame,
        key: Sequence[str],
        after_batch: Callable[[DataFrame, KeyedTable], None] | None = None,
    ) -> DataFrame:
        """Upsert a streaming aggregate's changed rows after each batch; return the final table.

        ``after_batch`` receives each batch's stored rows and the table, and may rerun on restart.
        """
        table = KeyedTable(self.lake, self.table, key)

        def upsert_batch(updates: DataFrame, batch_id: int) -> None:
            if len(table.batches()) >= UPSERTS_PER_COMPACTION:
                table.compact()
            self._store_once(updates, batch_id, table.upsert)
            if after_batch:
                after_batch(
                    self.lake.read_batch(self.table, batch_id).drop("revision"), table
                )

        self.run(aggregate_df, upsert_batch, mode="update")
        return table.read()

    def append_all(self, rows: DataFrame) -> DataFrame:
        """Append each batch to the table; return the final table."""

        def append_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.lake.append(self.table, batch_df, batch_id)

        self.run(
            rows,
            lambda batch_df, batch_id: self._store_once(
                batch_df, batch_id, append_batch
            ),
        )
        return self.lake.read(self.table)

    def _store_once(self, rows: DataFrame, batch_id: int, store: StoreBatch) -> None:
        """Write a batch idempotently. A stored batch is still evaluated so Spark commits state."""
        if self.lake.has_batch(self.table, batch_id):
            rows.write.format("noop").mode("overwrite").save()
        else:
            store(rows, batch_id)

    def _replay(self, given: Lake, name: str, columns: Sequence[str]) -> Lake:
        """Copy new source rows to the ``replay`` table and return the staging lake holding it."""
        staging_lake = Lake(given.spark, self._folder("input"))
        source_df = given.read(name)
        key = (
            ("file_name", "arrived_at")
            if name == drop_folder.PACKED_TABLE
            else LOADER_COLUMNS
        )

        def stage_rows(new_rows: DataFrame, load_id: str) -> None:
            staging_lake.append(
                "replay", new_rows.select(*columns).repartition(self.batches), load_id
            )

        Intake(staging_lake, "replay", key).apply_new(source_df, stage_rows)
        if staging_lake.read("replay").count() != source_df.count():
            raise DataCheckError(
                f"{given.path(name)} has lost rows that the stream has passed on"
            )
        return staging_lake

    def _require_same_table(self, input_files) -> None:
        """Fail if the source was rewritten. Appends preserve files, so checking one is enough."""
        spark = self.lake.spark
        marker_path = self._folder("first-file")
        first_file = read_text_file(spark, marker_path)
        if first_file and not input_files.contains(first_file):
            raise DataCheckError(
                f"the source of {self.table} was rewritten: use a new output"
            )
        if not first_file and input_files.nonEmpty():
            write_text_file(spark, marker_path, input_files.head())

    def _folder(self, subfolder: str) -> str:
        return f"{self.lake.folder}/streams/{self.table}/{subfolder}"

    def _reader(self, snapshot_df: DataFrame) -> DataStreamReader:
        files_per_batch = min(
            math.ceil(get_input_files(snapshot_df).size() / self.batches),
            MAX_FILES_PER_BATCH,
        )
        reader = self.lake.spark.readStream.schema(snapshot_df.schema)
        return reader.options(
            maxFilesPerTrigger=max(files_per_batch, 1), maxFileAge=MAX_FILE_AGE
        )
