"""Publish reports as wide-column tables."""

from collections.abc import Callable, Sequence
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, struct, to_json

from tillroll.operators.tables import create_labels_df, create_empty_df, union_by_name
from tillroll.sinks.target import (
    EXPLICIT_NULLS,
    Edition,
    Layout,
    TableStore,
    Target,
    any_null,
)
from tillroll.sources.lake import Lake


def build_create_table_cql(layout: Layout) -> str:
    """Build a report's CQL ``CREATE TABLE`` statement, with column types and primary key."""
    column_defs = ", ".join(
        f"{name} {sql_type.replace('string', 'text')}"
        for name, sql_type in layout.types.items()
    )
    return f"CREATE TABLE {layout.table} ({column_defs}, PRIMARY KEY ({', '.join(layout.key)}))"


class WideColumnTarget(Target):
    """Writes one table per report, keeping the last row in report order for each primary key.

    Wide-column stores upsert by key, so rows are deduplicated first to make parallel writes
    deterministic. They also reject nulls in a key, so those rows are quarantined in the
    ``set_aside`` table. The ``definitions`` table holds each table's DDL ``statement``. Both are
    stored in the ``notes`` lake. ``recreate`` is called with each table's name and DDL before any
    report rows are written, so that it can drop and recreate the table in an external store.
    """

    kind = "wide_column"

    def __init__(
        self,
        store: TableStore,
        notes: Lake,
        recreate: Callable[[str, str], object] | None = None,
    ):
        super().__init__(store)
        self.notes = notes
        self.recreate = recreate

    @classmethod
    def under(cls, lake: Lake, **options) -> Self:
        return super().under(
            lake, notes=Lake(lake.spark, f"{lake.folder}/{cls.kind}"), **options
        )

    def key(self, layout: Layout) -> list[str]:
        return layout.key

    def write_all(self, reports: Sequence[Edition]) -> DataFrame:
        spark = self.store.spark
        statements = (build_create_table_cql(report.layout) for report in reports)
        self.notes.replace(
            "definitions", create_labels_df(spark, "statement", statements)
        )
        null_key_dfs = [
            _find_null_key_rows(report) for report in reports if report.null_keys[-1]
        ]
        empty_df = create_empty_df(spark, "table_name string, report_row string")
        self.notes.replace("set_aside", union_by_name([empty_df, *null_key_dfs]))
        for report in reports if self.recreate else ():
            self.recreate(report.layout.table, build_create_table_cql(report.layout))
        return super().write_all(reports)

    def write(self, layout: Layout, df: DataFrame) -> DataFrame:
        deduped_df = self.last_rows(layout, df)
        for position, name in enumerate(layout.key, start=1):
            deduped_df = deduped_df.withMetadata(name, {"primary_key": position})
        return self.store.replace(layout.table, deduped_df)


def _find_null_key_rows(report: Edition) -> DataFrame:
    return report.rows.filter(any_null(report.layout.key)).select(
        lit(report.layout.table).alias("table_name"),
        to_json(struct(*report.layout.columns), EXPLICIT_NULLS).alias("report_row"),
    )
