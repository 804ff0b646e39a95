"""Base classes shared by all publishing targets, and the relational target."""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple, Protocol, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, expr

from tillroll.errors import require_equal
from tillroll.operators.picking import last_per_key
from tillroll.operators.tables import row_counts
from tillroll.sources.connector import Connector
from tillroll.sources.lake import Lake
from tillroll.workspace import materialise_with_metrics, run_concurrently

# Extra sort key column on every report row; sorting it ascending gives the report order.
REPORT_ORDER = "_report_order"
EXPLICIT_NULLS = {"ignoreNullFields": "false"}
# Reports with at most this many rows are coalesced to one partition to avoid later shuffles.
SHORT_REPORT_ROWS = 100_000


class Layout(NamedTuple):
    """A report's output schema, whose first ``key_size`` columns form its key."""

    name: str
    schema: str
    label: str
    key_size: int = 1

    @property
    def table(self) -> str:
        return f"report_{self.name}"

    @property
    def types(self) -> dict[str, str]:
        return dict(column.split() for column in self.schema.split(","))

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def key(self) -> list[str]:
        return self.columns[: self.key_size]

    @property
    def casts(self) -> list[str]:
        """SQL expressions that cast each column to its declared type."""
        return [
            f"cast({name} AS {sql_type}) AS {name}"
            for name, sql_type in self.types.items()
        ]


class Edition(NamedTuple):
    """A report materialised once for all targets, with the row counts collected in that pass.

    ``size`` is the total row count, and ``null_keys[n]`` is the number of rows with a null in any
    of the first n columns.
    """

    layout: Layout
    rows: DataFrame
    size: int
    null_keys: Sequence[int]

    @classmethod
    def of(cls, layout: Layout, df: DataFrame) -> Self:
        null_count_exprs = {
            name: count_if(any_null(layout.key[: index + 1]))
            for index, name in enumerate(layout.key)
        }
        report_df, metrics = materialise_with_metrics(
            df, _size=count("*"), **null_count_exprs
        )
        if metrics["_size"] <= SHORT_REPORT_ROWS:
            report_df = report_df.coalesce(1)
        return cls(
            layout,
            report_df,
            metrics["_size"],
            [0, *(metrics[name] for name in layout.key)],
        )


def any_null(columns: Sequence[str]) -> Column:
    return expr(" OR ".join(f"{name} IS NULL" for name in columns))


class TableStore(Protocol):
    """A storage backend for named tables, such as a ``Lake``, ``Database`` or ``Connector``."""

    spark: SparkSession

    def replace(self, name: str, df: DataFrame) -> DataFrame: ...

    def read(self, name: str) -> DataFrame: ...


class Target:
    """Publishes reports to a store as plain tables. Subclasses implement other data models."""

    kind: str
    folder_store: Callable[[SparkSession, str], TableStore] = Lake

    def __init__(self, store: TableStore):
        self.store = store

    @classmethod
    def under(cls, lake: Lake, **options) -> Self:
        """Create a target using the connector configured for its kind, or else a lake subfolder."""
        connector = Connector.configured(lake.spark, cls.kind)
        store = connector or cls.folder_store(lake.spark, f"{lake.folder}/{cls.kind}")
        return cls(store, **options)

    def publish(self, reports: Sequence[Edition]) -> DataFrame:
        """Overwrite each report in the store, even if it is now empty, and return audit counts.

        For each report, the audit counts stored rows and rows dropped for a null or duplicate key.
        Fails if the stored and expected row counts differ, as can happen after a task retry.
        """
        steps = {
            "expected": partial(self._expected_rows, reports),
            "stored": lambda: dict(self.write_all(reports).collect()),
        }
        expected_counts, stored_counts = run_concurrently(
            self.store.spark, steps
        ).values()
        require_equal(f"rows in the {self.kind} target", expected_counts, stored_counts)
        audit_rows = []
        for report in reports:
            stored_count = stored_counts[report.layout.name]
            null_key_count = report.null_keys[len(self.key(report.layout))]
            duplicate_count = report.size - null_key_count - stored_count
            audit_rows.append(
                f"('{self.kind}', '{report.layout.name}', {stored_count}L, {null_key_count}L, {duplicate_count}L)"
            )
        columns = "target, report, stored_rows, null_key_rows, overwritten_rows"
        return self.store.spark.sql(
            f"VALUES {', '.join(audit_rows)} AS audit({columns})"
        ).coalesce(1)

    def _expected_rows(self, reports: Sequence[Edition]) -> dict[str, int]:
        distinct_keys = {
            report.layout.name: report.rows.select(*key_cols).dropna().distinct()
            for report in reports
            if (key_cols := self.key(report.layout))
        }
        total_counts = {report.layout.name: report.size for report in reports}
        return total_counts | dict(
            row_counts(distinct_keys).collect() if distinct_keys else ()
        )

    def write_all(self, reports: Sequence[Edition]) -> DataFrame:
        """Write the reports and return each one's name and row count, read back from the store."""
        steps = {
            report.layout.name: partial(self.write, report.layout, report.rows)
            for report in reports
        }
        return row_counts(run_concurrently(self.store.spark, steps))

    def write(self, layout: Layout, df: DataFrame) -> DataFrame:
        return self.store.replace(layout.table, df.drop(REPORT_ORDER))

    def read(self, layout: Layout) -> DataFrame:
        """Read a published report back with its original columns."""
        return self.store.read(layout.table)

    def key(self, layout: Layout) -> list[str]:
        """Return this target's deduplication key columns, or an empty list if all rows are kept."""
        return []

    def last_rows(self, layout: Layout, df: DataFrame) -> DataFrame:
        """Drop rows with a null in ``key`` and deduplicate, keeping the last in report order."""
        key_cols = self.key(layout)
        return last_per_key(
            df.dropna(subset=key_cols),
            key_cols,
            REPORT_ORDER,
            layout.columns[len(key_cols) :],
        )


class RelationalTarget(Target):
    """Writes one table per report, keeping all rows."""

    kind = "relational"
