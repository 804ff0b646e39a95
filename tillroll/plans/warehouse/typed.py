"""Cast the all-text raw table to its declared types and report nulled or truncated values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tillroll.errors import DataCheckError
from tillroll.functions.parsing import (
    cast_to_declared_type_sql,
    offends_sql,
    violation_reason_sql,
)
from tillroll.schema import SALE_COLUMNS, SALE_RECORD
from tillroll.sources.lake import Lake

CONVERTED_COLUMNS = tuple(column.name for column in SALE_RECORD if not column.is_text)


def with_declared_types(raw: DataFrame) -> DataFrame:
    """Cast every raw row to the declared types and add its count of unparseable values."""
    non_null_count = " + ".join(
        f"int({name} IS NOT NULL)" for name in CONVERTED_COLUMNS
    )
    cast_exprs = (
        f"{cast_to_declared_type_sql(name)} AS {name}" for name in SALE_COLUMNS
    )
    typed = raw.selectExpr("row_id", *cast_exprs, f"{non_null_count} AS given")
    return typed.selectExpr(
        "row_id", *SALE_COLUMNS, f"given - ({non_null_count}) AS unreadable_count"
    )


def find_invalid_rows(raw: DataFrame) -> DataFrame:
    """Return the raw rows in which casting would null out or truncate a value."""
    return raw.filter(
        f"array_contains(array({', '.join(map(offends_sql, SALE_COLUMNS))}), true)"
    )


def find_invalid_values(
    raw: DataFrame, columns: Sequence[str] = SALE_COLUMNS
) -> DataFrame:
    """List each value in ``columns`` that casting would null out or truncate, with a ``reason``."""

    def build_violation_sql(name: str) -> str:
        fields = f"'{name}' AS column_name, {name} AS raw_value, {violation_reason_sql(name)} AS reason"
        return f"if({offends_sql(name)}, struct({fields}), NULL)"

    violations_expr = (
        f"explode(array({', '.join(map(build_violation_sql, columns))})) AS finding"
    )
    checked = raw.selectExpr("row_id", violations_expr)
    return checked.filter("finding IS NOT NULL").select("row_id", "finding.*")


def unreadable_values(raw: DataFrame) -> DataFrame:
    """Return the numeric and date values that become null when cast."""
    return find_invalid_values(raw, CONVERTED_COLUMNS)


def typed_sales(
    spark: SparkSession, source: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Cast the all-text raw table to its declared types, counting unparseable values per row.

    With ``strict``, any unparseable value fails the job before anything is written.
    """
    raw = Lake(spark, source).read("staged_sales")
    if strict and (violation := unreadable_values(raw).first()):
        raise DataCheckError(
            f"row {violation.row_id}: {violation.raw_value!r} in {violation.column_name} is unreadable"
        )
    lake = Lake.for_output(spark, output, "typed_sales")
    return lake.replace("typed_sales", with_declared_types(raw))


def typed_rejects(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """List the raw values that casting would null out or truncate, and quarantine their rows.

    Writes the rows to ``quarantined_sales``, the values to ``rejected_values`` and the counts
    per column and reason to ``reject_counts``. The raw table is read once.
    """
    lake = Lake.for_output(spark, output, "typed_rejects")
    raw = Lake(spark, source).read("staged_sales")
    quarantined = lake.replace("quarantined_sales", find_invalid_rows(raw))
    rejected = lake.replace("rejected_values", find_invalid_values(quarantined))
    counts = rejected.groupBy("column_name", "reason").agg(
        count("*").alias("value_count")
    )
    lake.replace("reject_counts", counts)
    return rejected
