"""Column expressions for parsing the CSV dialect of the sales exports.

Fields are comma-delimited and records end with LF or CRLF. A field that starts with a double
quote extends to its closing quote, or to the end of the file if unterminated, and may contain
commas, line breaks and doubled quotes; text after the closing quote is appended to the field.
Other quotes, backslashes and a lone CR are literal characters. A leading byte-order mark and empty
lines are ignored.

Spark's built-in CSV reader cannot be configured for this dialect: it uses one line ending per file,
keeps the quotes of a field with trailing text, and does not expose a record's field count.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    array_size,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

# Every repeated group is possessive, so matching takes linear time and cannot overflow the stack.
_QUOTED_CONTENT = r'(?:[^"]+|"")*+'
_QUOTED = rf'"{_QUOTED_CONTENT}"?+'
# Commas affect record boundaries only before a quote, so text between quotes is consumed in bulk.
_RECORD_TEXT = rf'(?:{_QUOTED})?+(?:[^"\r\n]+|(?<=,){_QUOTED}|"|\r(?!\n))*+'
_BYTE_ORDER_MARK = r"(?:\A\x{FEFF})?+"
_RECORD = rf"{_BYTE_ORDER_MARK}({_RECORD_TEXT})(?:\r?\n|\z)"
_FIELD_AFTER_COMMA = rf",((?:{_QUOTED})?+[^,]*+)"
_QUOTED_FIELD = rf'(?s)\A"({_QUOTED_CONTENT})"?+(.*)'


def split_records(file_text: Column) -> Column:
    """Split a file's text into record strings without line endings, starting with the header."""
    return array_remove(regexp_extract_all(file_text, lit(_RECORD), 1), "")


def count_fields(record: Column) -> Column:
    return array_size(_split_raw_fields(record))


def split_fields(record: Column) -> Column:
    """Split a record into values. Empty fields are null if unquoted and empty strings if quoted."""
    return transform(_split_raw_fields(record), _unquote)


def _split_raw_fields(record: Column) -> Column:
    regex_fields = regexp_extract_all(
        concat(lit(","), record), lit(_FIELD_AFTER_COMMA), 1
    )
    return when(record.contains('"'), regex_fields).otherwise(split(record, ","))


def _unquote(field: Column) -> Column:
    unescaped = replace(regexp_extract(field, _QUOTED_FIELD, 1), lit('""'), lit('"'))
    trailing = regexp_extract(field, _QUOTED_FIELD, 2)
    return when(field.startswith('"'), concat(unescaped, trailing)).when(
        field != "", field
    )
