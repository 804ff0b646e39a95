"""Tests for the CSV dialect and value parsing rules.

All inputs are synthetic, and many are intentionally malformed.
"""

import random
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, transform

from tests.support import create_df, reference_parse_csv
from tillroll.functions.csv import count_fields, split_fields, split_records
from tillroll.functions.parsing import (
    parse_value_sql,
    inferred_type_name,
    infer_type_index,
)


def parse_csv_texts(spark, texts: list[str]) -> list:
    files_df = create_df(spark, "text string", [(text,) for text in texts])
    records = split_records(col("text"))
    fields = transform(records, split_fields)
    counts = transform(records, count_fields)
    return files_df.select(fields.alias("fields"), counts.alias("counts")).collect()


@pytest.mark.parametrize(
    "text, records",
    [
        ('a,,""\r\nb', [["a", None, ""], ["b"]]),
        ('"a,\r\n""b"" "c"d,e\n', [['a,\r\n"b" c"d', "e"]]),
        ('\ufeff"a"\n\n\r\nb\rc\\,d"e', [["a"], ["b\rc\\", 'd"e']]),
        ('a,"never closed\nb,c\n', [["a", "never closed\nb,c\n"]]),
        ("", []),
    ],
)
def test_parses_csv_dialect_examples(spark, text, records):
    assert reference_parse_csv(text) == records
    assert parse_csv_texts(spark, [text])[0].fields == records


def test_matches_reference_parser_on_random_input(spark):
    rng = random.Random(1)
    tokens = [
        '"',
        '"',
        '""',
        ",",
        ",",
        "\n",
        "\r\n",
        "\r",
        "a",
        "é😀",
        " ",
        "\\",
        "\ufeff",
    ]
    texts = ["".join(rng.choices(tokens, k=rng.randrange(16))) for _ in range(5_000)]
    for text, parsed in zip(texts, parse_csv_texts(spark, texts)):
        assert parsed.fields == reference_parse_csv(text), repr(text)
        assert parsed.counts == list(map(len, parsed.fields)), repr(text)


def test_very_long_fields_and_records_do_not_overflow_the_stack(spark):
    quoted_field = '"' + 'x""\n' * 300_000 + '"'
    wide_record = '"a",' * 100_000
    long_field, long_record = parse_csv_texts(
        spark, [f"{quoted_field},b\nc", wide_record]
    )
    assert long_field.fields == [['x"\n' * 300_000, "b"], ["c"]]
    assert long_record.counts == [100_001]


VALID_VALUES_BY_TYPE = {
    "int": {" 007 ": 7, "+7": 7, "-0": 0, "-2147483648": -(2**31), "0" * 40 + "1": 1},
    "bigint": {"2147483648": 2**31, "9223372036854775807": 2**63 - 1},
    "decimal(10,2)": {
        "1.005": Decimal("1.01"),
        " -1.005 ": Decimal("-1.01"),
        "99999999.994": Decimal("99999999.99"),
        "0.004" + "9" * 60: Decimal("0.00"),
        "0" * 60 + "12": Decimal("12.00"),
    },
    "date": {
        "3/5/2024": date(2024, 3, 5),
        "02/29/2024": date(2024, 2, 29),
        "10/10/1582": date(1582, 10, 10),
        "1/1/0001": date(1, 1, 1),
    },
}
INVALID_VALUES_BY_TYPE = {
    "int": ["", " ", "3.5", "3.", "1e3", "\t7", "7\n", "٣", "- 7", "2147483648"],
    "bigint": ["9223372036854775808", "7L"],
    "decimal(10,2)": [".5", "5.", "12,50", "$4.99", "NaN", "99999999.995", "9" * 60],
    "date": [
        "",
        "2/29/2023",
        "13/1/2024",
        "1/1/0000",
        "1/1/24",
        " 1/1/2024",
        "2024-01-01",
    ],
}


@pytest.mark.parametrize("sql_type", VALID_VALUES_BY_TYPE)
def test_parses_only_supported_formats(spark, sql_type):
    expected = VALID_VALUES_BY_TYPE[sql_type] | dict.fromkeys(
        [*INVALID_VALUES_BY_TYPE[sql_type], None]
    )
    df = create_df(spark, "text string", [(text,) for text in expected])
    assert (
        dict(df.selectExpr("text", parse_value_sql("text", sql_type)).collect())
        == expected
    )


def test_infers_narrowest_type_for_each_value(spark):
    expected = {
        "": None,
        " -7": "int",
        "2147483648": "bigint",
        "9" * 30: "double",
        "1.0": "double",
    }
    expected |= {"1e3": "string", "3/5/2024": "string"}
    df = create_df(spark, "text string", [(text,) for text in expected])
    assert (
        dict(df.select("text", inferred_type_name(infer_type_index("text"))).collect())
        == expected
    )
