"""Strict parsing of strings into numbers and dates that never raises on invalid input.

Spark's casts accept formats that are invalid in a sales export (tabs, exponents, ``.5``, ISO
dates), so each cast is guarded by a regex. The ``_sql`` functions return SQL strings, since Spark
parses a fifty-column projection much faster than Python can build one.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import get, lit

from tillroll.schema import SALE_COLUMNS_BY_NAME

INTEGER_PATTERN = r"\A *[+-]?[0-9]++ *\z"
DECIMAL_PATTERN = r"\A *[+-]?[0-9]++(\.[0-9]++)? *\z"
DATE_PATTERN = r"\A[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z"

# Inferred types from narrowest to widest.
INFERRED_TYPES = ("int", "bigint", "double", "string")


def is_well_formed_sql(expr: str, sql_type: str) -> str:
    """Return SQL that checks ``expr`` against the type's format, without validating its range."""
    patterns = {"int": INTEGER_PATTERN, "bigint": INTEGER_PATTERN, "date": DATE_PATTERN}
    return f"{expr} RLIKE r'{patterns.get(sql_type, DECIMAL_PATTERN)}'"


def parse_value_sql(expr: str, sql_type: str) -> str:
    """Return SQL that parses ``expr`` as a number or date; null if malformed or out of range."""
    normalized = expr
    if sql_type == "date":
        normalized = f"right({expr}, 4) || '-' || replace(substring_index({expr}, '/', 2), '/', '-')"
    return f"if({is_well_formed_sql(expr, sql_type)}, try_cast({normalized} AS {sql_type}), NULL)"


def cast_to_declared_type_sql(name: str) -> str:
    """Return SQL that casts a raw sale column to its declared type, truncating overlong text."""
    column = SALE_COLUMNS_BY_NAME[name]
    if not column.is_text:
        return parse_value_sql(name, column.type)
    return f"substring({name}, 1, {column.length})" if column.length else name


def declared(name: str, alias: str | None = None) -> Column:
    """Return ``cast_to_declared_type_sql`` as a Column named ``alias``, or ``name`` by default."""
    return F.expr(f"{cast_to_declared_type_sql(name)} AS {alias or name}")


def parse_sale_date() -> Column:
    """Parse ``sale_date`` as a date, returning null if it is invalid."""
    return F.expr(cast_to_declared_type_sql("sale_date"))


def offends_sql(name: str) -> str:
    """Return SQL that checks whether casting would null out or truncate the column's value."""
    column = SALE_COLUMNS_BY_NAME[name]
    if not column.is_text:
        return f"({name} IS NOT NULL AND {cast_to_declared_type_sql(name)} IS NULL)"
    if column.length:
        # Byte length is already known, so checking it first skips most character counts.
        return f"(octet_length({name}) > {column.length} AND length({name}) > {column.length})"
    return "false"


def violation_reason_sql(name: str) -> str:
    """Return SQL for the reason code of a value already known to violate the schema."""
    column = SALE_COLUMNS_BY_NAME[name]
    if column.is_number:
        return (
            f"if({is_well_formed_sql(name, column.type)}, 'out_of_range', 'bad_number')"
        )
    return "'too_long'" if column.is_text else "'bad_date'"


def infer_type_index(expr: str) -> Column:
    """Return the index in ``INFERRED_TYPES`` of the narrowest type that can hold the value.

    Null and empty strings carry no type information and return null. Most other strings start
    with a letter, so their type is resolved without evaluating the regex.
    """
    return F.expr(f"""
        CASE WHEN {expr} IS NULL OR {expr} = '' THEN NULL
             WHEN {expr} >= 'A' OR NOT {is_well_formed_sql(expr, "double")} THEN 3
             WHEN contains({expr}, '.') OR try_cast({expr} AS bigint) IS NULL THEN 2
             WHEN try_cast({expr} AS bigint) BETWEEN -2147483648 AND 2147483647 THEN 0
             ELSE 1 END
        """)


def inferred_type_name(type_index: Column) -> Column:
    """Return the type name at the given index of ``INFERRED_TYPES``."""
    return get(lit(list(INFERRED_TYPES)), type_index)
