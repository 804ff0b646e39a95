"""CSV load with schema inference: column names come from the headers and types from the values."""

from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrays_zip,
    avg,
    coalesce,
    expr,
    lit,
    posexplode,
    size,
    transform,
)

from tillroll.functions.parsing import inferred_type_name, infer_type_index
from tillroll.operators.tables import union_by_name
from tillroll.sources.drop_folder import (
    parse_records,
    split_into_chunks,
    read_drop_folder,
    require_csv_files,
)
from tillroll.sources.lake import Lake

DOUBLE_DIGITS = 15
DECIMAL_DIGITS = 38

_RESERVED_COLUMNS = ("file_name", "record_number", "extra_fields")

# Header fields are matched across files by name and occurrence index, since names can repeat.
_HEADER_FIELDS = """
    transform(header, (name, place) -> struct(
        coalesce(nullif(name, ''), concat('_c', place)) AS name,
        size(filter(slice(header, 1, place), earlier -> earlier = name)) AS repeat))
"""


class InferredColumn(NamedTuple):
    """An output column and the header field it is read from."""

    name: str
    type: str
    header_name: str
    repeat: int


def infer_schema(chunks: DataFrame) -> list[InferredColumn]:
    """Return the columns from all headers, each with the narrowest type that fits its values.

    Inference scans every value in every file without sampling, so the later cast cannot fail.
    Numbers that exceed double precision become decimals, or stay strings if those are too narrow.
    """
    with_headers = chunks.withColumn("headings", expr(_HEADER_FIELDS))
    header_fields = with_headers.select(
        posexplode("headings").alias("place", "own")
    ).select("own.*", "place")
    value_types = (
        parse_records(with_headers, "headings")
        .selectExpr("inline(arrays_zip(headings, fields))")
        .select("headings.*", "fields", infer_type_index("fields").alias("width"))
        .selectExpr(
            "name",
            "repeat",
            "width",
            "if(width < 3, split(trim(LEADING ' +-0' FROM rtrim(fields)), r'\\.'), NULL) AS digits",
        )
    )
    integer_digits, scale = (
        f"coalesce(max(length(get(digits, {part}))), 0)" for part in (0, 1)
    )
    high_precision_type = f"""
        CASE WHEN max(width) <> 2 OR {integer_digits} + {scale} <= {DOUBLE_DIGITS} THEN NULL
             WHEN {integer_digits} + {scale} > {DECIMAL_DIGITS} THEN 'string'
             ELSE concat('decimal({DECIMAL_DIGITS},', {scale}, ')') END
    """
    narrowest_type = coalesce(
        expr(high_precision_type), inferred_type_name(F.max("width"))
    )
    schema_rows = (
        union_by_name([header_fields, value_types.filter("name IS NOT NULL")])
        .groupBy("name", "repeat")
        .agg(avg("place").alias("place"), narrowest_type.alias("type"))
        .orderBy("place", "name", "repeat")
        .collect()
    )
    used_names = set(_RESERVED_COLUMNS)
    return [
        InferredColumn(
            _make_unique_name(row.name, used_names),
            row.type or "string",
            row.name,
            row.repeat,
        )
        for row in schema_rows
    ]


def apply_inferred_schema(chunks: DataFrame, schema: list[InferredColumn]) -> DataFrame:
    """Cast every record to ``schema``, keeping fields beyond its header as JSON in ``extra_fields``."""
    target_fields = arrays_zip(
        lit([column.header_name for column in schema])
        .cast("array<string>")
        .alias("name"),
        lit([column.repeat for column in schema]).cast("array<int>").alias("repeat"),
    )
    field_indices = transform(
        target_fields, lambda field: array_position("headings", field) - 1
    )
    indexed_chunks = chunks.withColumn("headings", expr(_HEADER_FIELDS)).withColumns(
        {"slots": field_indices.cast("array<int>"), "width": size("headings")}
    )
    rows = parse_records(indexed_chunks, "slots", "width").selectExpr(
        "source_file",
        "row_id.record",
        "if(size(fields) > width, to_json(slice(fields, width + 1, size(fields))), NULL)",
        *(
            f"cast(nullif(get(fields, slots[{index}]), '') AS {column.type})"
            for index, column in enumerate(schema)
        ),
    )
    return rows.toDF(*_RESERVED_COLUMNS, *(column.name for column in schema))


def csv_load_inferred(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load CSV files with an unknown schema into one table, inferring column names and types.

    Columns are matched by header name, so files may have different columns in any order.
    """
    chunks = split_into_chunks(require_csv_files(read_drop_folder(spark, source)))
    lake = Lake.for_output(spark, output, "csv_load_inferred")
    return lake.replace(
        "inferred_sales", apply_inferred_schema(chunks, infer_schema(chunks))
    )


def _make_unique_name(base_name: str, used_names: set[str]) -> str:
    """Reserve and return ``base_name``, adding a numeric suffix on a case-insensitive collision."""
    candidates = (f"{base_name}_{suffix}" for suffix in count(2))
    name = base_name
    while name.lower() in used_names:
        name = next(candidates)
    used_names.add(name.lower())
    return name
