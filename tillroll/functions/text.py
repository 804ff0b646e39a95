"""Text normalization for matching values that differ only in formatting."""

from pyspark.sql import Column
from pyspark.sql.functions import col, decode, lit, lower, nullif, regexp_replace, trim


def normalize_text(name: str) -> Column:
    """Trim and lowercase a column, returning null if the result is empty."""
    return nullif(lower(trim(name)), lit(""))


def extract_digits(name: str) -> Column:
    """Extract the digits of a phone number, returning null if there are none."""
    return nullif(regexp_replace(name, "[^0-9]+", ""), lit(""))


def to_byte_string(name: str) -> Column:
    """Decode each byte as one character so that even invalid UTF-8 values stay distinct."""
    return decode(col(name).cast("binary"), "ISO-8859-1")
