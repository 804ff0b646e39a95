"""Publish each report as a JSON array under a single key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    json_array_length,
    lit,
    monotonically_increasing_id,
    nullif,
    sort_array,
    spark_partition_id,
    struct,
    substr,
    to_json,
)

from tillroll.operators.tables import create_labels_df, union_by_name
from tillroll.sinks.target import EXPLICIT_NULLS, REPORT_ORDER, Edition, Layout, Target

KEY_PREFIX = "report:"


class KeyValueTarget(Target):
    """Writes one key per report to ``entries``, with its rows as a JSON array in report order."""

    kind = "key_value"

    def write_all(self, reports: Sequence[Edition]) -> DataFrame:
        reports_by_key = {KEY_PREFIX + report.layout.name: report for report in reports}
        element_dfs = [
            _to_json_elements(key, report) for key, report in reports_by_key.items()
        ]
        keys_df = create_labels_df(self.store.spark, "entry_key", reports_by_key)
        stored_df = self.store.replace(
            "entries", _to_json_arrays(union_by_name([*element_dfs, keys_df]))
        )
        report_name = substr("entry_key", lit(len(KEY_PREFIX) + 1))
        return stored_df.groupBy(report_name).agg(F.sum(json_array_length("value")))

    def read(self, layout: Layout) -> DataFrame:
        """Return one row per array element: ``entry_key``, 1-based ``position`` and its fields."""
        entry_df = self.store.read("entries").filter(
            f"entry_key = '{KEY_PREFIX}{layout.name}'"
        )
        explode_expr = f"posexplode(from_json(value, 'array<struct<{layout.schema}>>')) AS (place, own)"
        return entry_df.selectExpr("entry_key", explode_expr).selectExpr(
            "entry_key", "place + 1 AS position", "own.*"
        )

    def keys(self, prefix: str = KEY_PREFIX) -> DataFrame:
        """Return the stored keys that start with ``prefix``."""
        keys_df = self.store.read("entries").select("entry_key")
        return keys_df.filter(col("entry_key").startswith(prefix))


def _to_json_elements(key: str, report: Edition) -> DataFrame:
    """Serialise each row to JSON ``text``, with sort key ``place`` and partition ID ``slice``."""
    return report.rows.orderBy(REPORT_ORDER).select(
        lit(key).alias("entry_key"),
        spark_partition_id().alias("slice"),
        monotonically_increasing_id().alias("place"),
        to_json(struct(*report.layout.columns), EXPLICIT_NULLS).alias("text"),
    )


def _to_json_arrays(elements_df: DataFrame) -> DataFrame:
    """Aggregate the elements into one JSON array per key.

    Partitions of all reports are aggregated in parallel, so the final task for a key only
    concatenates the partial results.
    """
    joined_text = array_join(
        sort_array(collect_list(struct("place", "text")))["text"], ","
    )
    # A key's placeholder row yields an empty string; convert it to null to avoid an extra comma.
    return (
        elements_df.groupBy("entry_key", "slice")
        .agg(F.min("place").alias("place"), nullif(joined_text, lit("")).alias("text"))
        .groupBy("entry_key")
        .agg(concat(lit("["), joined_text, lit("]")).alias("value"))
    )
