"""Incremental ingestion of unprocessed rows from a raw table.

Loaders append to the raw tables and may also rewrite or compact them, so a job can neither treat
a whole raw table as new data nor rely on file tracking alone.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    isnull,
    lit,
    md5,
    struct,
    to_json,
    unhex,
    unix_micros,
    when,
)

from tillroll.errors import DataCheckError, require_equal
from tillroll.operators.tables import hash_row
from tillroll.schema import LOADER_COLUMNS
from tillroll.sources.lake import Lake
from tillroll.workspace import materialise, materialise_with_metrics, temporary_steps

LOAD_PREFIX = "load-"

_FILE_METADATA_EXPR = (
    "struct(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)"
)


class Intake:
    """Tracks which raw rows, identified by ``key``, have been ingested into ``table``.

    A load first claims its rows in ``<table>_claims``, is then applied, and is committed by
    recording the scanned files in ``<table>_inputs``. Those files are not reprocessed. An
    interrupted load is resumed with the same name and rows. The last key column should increase
    over time, since it is used to prune the claims that are read.
    """

    def __init__(self, lake: Lake, table: str, key: Sequence[str] = LOADER_COLUMNS):
        self.lake = lake
        self.key = key
        self.claims = f"{table}_claims"
        self.inputs = f"{table}_inputs"

    def start_over(self, raw_df: DataFrame) -> None:
        """Reset the ingestion state for a full rebuild of the table from ``raw_df``."""
        if self.lake.has(self.inputs):
            self.lake.swap(self.inputs, self.lake.read(self.inputs).limit(0))
        self.lake.replace(
            self.claims, self._marked(raw_df).select("_time", "_key", "_content")
        )

    def start_like(self, source: "Intake") -> None:
        """Copy the claims of ``source`` when this table is initially built from its table."""
        if source.lake.has(source.claims):
            if source.lake.has_batch(source.claims, source.closed_loads() + 1):
                raise DataCheckError(
                    f"a load in {source.claims} has stopped: run its job again"
                )
            self.lake.replace(self.claims, source.lake.read(source.claims))

    def closed_loads(self) -> int:
        return sum(
            batch.startswith(LOAD_PREFIX) for batch in self.lake.batches(self.inputs)
        )

    def apply_new(
        self,
        raw_df: DataFrame,
        apply_load: Callable[[DataFrame, str], object],
        files_df: DataFrame | None = None,
    ) -> list[str]:
        """Call ``apply_load`` with the new rows of the stored table ``raw_df`` and the load name.

        ``apply_load`` must be idempotent per load name. Returns the names of the applied loads, or
        of the most recent load if nothing was new. The initial load may be empty. Intakes that read
        the same raw table can share a materialised ``get_min_time_per_file`` result as ``files_df``.
        """
        tracked_df = self._marked(raw_df, expr(f"{_FILE_METADATA_EXPR} AS _file"))
        files_df = (
            get_min_time_per_file(raw_df, self.key) if files_df is None else files_df
        )
        previous_load_id = load_id = self.closed_loads()
        with temporary_steps():
            if self.lake.has_batch(self.claims, load_id + 1):
                load_id += 1
                claims_df = self.lake.read_batch(self.claims, load_id)
                replay_df = materialise(
                    tracked_df.join(claims_df, claims_df.columns, "left_semi")
                )
                require_equal(
                    "rows of the load that stopped",
                    claims_df.count(),
                    replay_df.count(),
                )
                apply_load(
                    replay_df.select(*raw_df.columns), _format_load_name(load_id)
                )
                self.lake.append(
                    self.inputs,
                    tracked_df.select("_file").limit(0),
                    _format_load_name(load_id),
                )

            new_df, min_time, has_claims = tracked_df, None, self.lake.has(self.claims)
            if load_id:
                new_df, files_df, min_time = self._from_unread_files(
                    tracked_df, files_df
                )
            elif has_claims:
                min_time = files_df.agg(F.min("earliest").cast("string")).first()[0]
            if has_claims and min_time is not None:
                new_df = self._unclaimed(new_df, min_time)
            if not load_id or not new_df.isEmpty():
                load_id += 1
                self.lake.append(
                    self.claims, new_df.select("_time", "_key", "_content"), load_id
                )
                apply_load(new_df.select(*raw_df.columns), _format_load_name(load_id))
                self.lake.append(
                    self.inputs, files_df.select("_file"), _format_load_name(load_id)
                )
            elif min_time is not None:
                self.lake.append(self.inputs, files_df.select("_file"))
        return [
            _format_load_name(i)
            for i in range(min(previous_load_id + 1, load_id), load_id + 1)
        ]

    def _marked(self, raw_df: DataFrame, *extra_cols: Column) -> DataFrame:
        return raw_df.select(
            "*",
            col(self.key[-1]).alias("_time"),
            unhex(md5(to_json(struct(*self.key)))).alias("_key"),
            hash_row(raw_df).alias("_content"),
            *extra_cols,
        )

    def _from_unread_files(
        self, df: DataFrame, files_df: DataFrame
    ) -> tuple[DataFrame, DataFrame, str | None]:
        """Return the rows from unread files, the files themselves, and their earliest row time.

        Spark prunes files by modification time. That is enough to isolate the unread files, unless
        a processed file is at least as recent as one of them; only then is a join needed.
        """
        read_files_df = self.lake.read(self.inputs).withColumn("is_read", lit(True))
        is_unread = isnull("is_read")
        modified_at = unix_micros("_file.file_modification_time")
        file_status_df, metrics = materialise_with_metrics(
            files_df.filter("earliest IS NOT NULL").join(
                read_files_df, "_file", "left"
            ),
            earliest=F.min(when(is_unread, col("earliest"))).cast("string"),
            oldest_unread=F.min(when(is_unread, modified_at)),
            newest_read=F.max(when(~is_unread, modified_at)),
        )
        unread_files_df = file_status_df.filter(is_unread)
        min_time = metrics["earliest"]
        if min_time is None:
            return df.limit(0), unread_files_df, None
        recent_df = _filter_since(
            df.filter(modified_at >= metrics["oldest_unread"]), min_time
        )
        if (
            metrics["newest_read"] is not None
            and metrics["newest_read"] >= metrics["oldest_unread"]
        ):
            recent_df = materialise(
                recent_df.join(unread_files_df, "_file", "left_semi")
            )
        return recent_df, unread_files_df, min_time

    def _unclaimed(self, df: DataFrame, min_time: str) -> DataFrame:
        """Return the unclaimed rows, skipping the join if all rows are newer than every claim."""
        claims_df = _filter_since(self.lake.read(self.claims), min_time)
        if claims_df.isEmpty():
            return df
        joined_df = df.join(
            claims_df.selectExpr("_key", "_content AS _claimed"), "_key", "left"
        )
        new_df = materialise(joined_df.filter("NOT _claimed <=> _content"))
        if (
            changed_row := new_df.filter("_claimed IS NOT NULL")
            .select(*self.key)
            .first()
        ):
            raise DataCheckError(
                f"the raw row {changed_row.asDict()} was applied with other content"
            )
        return new_df


def get_min_time_per_file(
    raw_df: DataFrame, key: Sequence[str] = LOADER_COLUMNS
) -> DataFrame:
    """Return the ``earliest`` time per file of a stored raw table, reading only the time column."""
    return raw_df.groupBy(expr(f"{_FILE_METADATA_EXPR} AS _file")).agg(
        F.min(key[-1]).alias("earliest")
    )


def _filter_since(df: DataFrame, min_time: str) -> DataFrame:
    return df.filter(col("_time") >= lit(min_time).cast(df.schema["_time"].dataType))


def _format_load_name(load_id: int) -> str:
    return f"{LOAD_PREFIX}{load_id}"
