"""Table utilities: unions, row counts, checksums and key constraint validation."""

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, expr, lit
from pyspark.sql.types import StructType

from tillroll.errors import DataCheckError


class ForeignKey(NamedTuple):
    """Constraint that every non-null ``table.column`` value exists in ``parent.parent_column``."""

    table: str
    column: str
    parent: str
    parent_column: str


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    first_df, *other_dfs = dfs
    if not other_dfs:
        return first_df
    # Spark reanalyses the whole plan after each union, so build a balanced tree instead of a chain.
    mid = len(other_dfs) // 2
    left_df = union_by_name([first_df, *other_dfs[:mid]])
    right_df = union_by_name(other_dfs[mid:])
    return left_df.unionByName(right_df, allowMissingColumns=True)


def create_labels_df(
    spark: SparkSession, column: str, values: Iterable[str | int]
) -> DataFrame:
    """Create one row per value. Union it with the data before grouping to preserve empty groups."""
    return spark.range(1, numPartitions=1).select(
        explode(lit(list(values))).alias(column)
    )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame with the given schema that the query optimiser knows is empty."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_columns = (
        lit(None).cast(field.dataType).alias(field.name) for field in fields
    )
    return spark.range(1).select(*null_columns).limit(0)


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name`` and ``row_count`` per table, including empty ones, in a single job."""
    spark = next(iter(tables.values())).sparkSession
    is_row = lit(True).alias("is_row")
    tagged_dfs = [
        df.select(lit(name).alias("table_name"), is_row) for name, df in tables.items()
    ]
    combined_df = union_by_name(
        [*tagged_dfs, create_labels_df(spark, "table_name", tables)]
    )
    return combined_df.groupBy("table_name").agg(count("is_row").alias("row_count"))


def hash_row(df: DataFrame) -> Column:
    """Return a hash of all columns that is also sensitive to which columns are null."""
    hash_args = ", ".join(f"`{name}`, isnull(`{name}`)" for name in df.columns)
    return expr(f"xxhash64({hash_args})")


def compute_table_checksum(df: DataFrame) -> tuple[int, int]:
    """Return the row count and an order-independent checksum of the rows."""
    checksum_expr = F.sum(hash_row(df).cast("decimal(38,0)"))
    row_count, checksum = df.agg(count("*"), checksum_expr).first()
    return row_count, int(checksum or 0)


def find_key_violations(
    tables: Mapping[str, DataFrame],
    primary_keys: Mapping[str, Sequence[str]],
    foreign_keys: Sequence[ForeignKey],
) -> DataFrame:
    """Return each violated ``constraint`` on integer keys, with its number of invalid ``keys``.

    All keys and references are checked in one aggregation, which avoids join skew from hot keys.
    """
    unique_keys = {(table, tuple(columns)) for table, columns in primary_keys.items()}
    referenced_keys = {(fk.parent, (fk.parent_column,)) for fk in foreign_keys}
    key_dfs = [
        tables[table].selectExpr(
            f"'{table}({', '.join(columns)})' AS target",
            f"cast(array({', '.join(columns)}) AS array<bigint>) AS key",
            f"{(table, columns) in unique_keys} AS must_be_unique",
        )
        for table, columns in sorted(unique_keys | referenced_keys)
    ]
    reference_dfs = [
        tables[fk.table]
        .filter(f"{fk.column} IS NOT NULL")
        .selectExpr(
            f"'{fk.parent}({fk.parent_column})' AS target",
            f"array(cast({fk.column} AS bigint)) AS key",
        )
        for fk in foreign_keys
    ]
    violation_expr = """
        CASE WHEN count(must_be_unique) = 0 THEN 'foreign key to '
             WHEN any(must_be_unique) AND (count(must_be_unique) > 1 OR key <> array_compact(key))
             THEN 'primary key of ' END || target AS constraint
    """
    return (
        union_by_name([*key_dfs, *reference_dfs])
        .groupBy("target", "key")
        .agg(expr(violation_expr))
        .filter("constraint IS NOT NULL")
        .groupBy("constraint")
        .agg(count("*").alias("keys"))
    )


def validate_keys(
    tables: Mapping[str, DataFrame],
    primary_keys: Mapping[str, Sequence[str]],
    foreign_keys: Sequence[ForeignKey],
) -> None:
    """Raise ``DataCheckError`` if ``find_key_violations`` reports any violations."""
    violations = dict(find_key_violations(tables, primary_keys, foreign_keys).collect())
    if violations:
        raise DataCheckError(f"keys that break a constraint: {violations}")
