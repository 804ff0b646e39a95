"""Test row numbers, running sums and ranks across partitions against built-in window functions."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, lag, lead, rank, row_number

from tests.support import assert_same_rows, create_df, collect_sorted_rows, settings
from tillroll.functions.ordering import sort_key
from tillroll.operators.ordered import (
    add_row_numbers,
    add_window_columns,
    rank_distinct_values,
)
from tillroll.operators.picking import first_per_key, last_per_key

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def rows(spark):
    """Return skewed data where one group spans many partitions and the others share partitions."""
    rng = random.Random(3)
    groups = [
        rng.choice(["hot"] * 12 + [None, "", "a", "b", "é", "z"]) for _ in range(300)
    ]
    records = [
        (group, position, rng.randrange(-5, 9), rng.choice([None, "x", "y"]))
        for position, group in enumerate(groups)
    ]
    rng.shuffle(records)
    return create_df(
        spark, "team string, place int, amount bigint, note string", records
    )


@pytest.mark.parametrize("slices", [1, 7, 50])
def test_row_numbers_are_independent_of_partition_count(spark, rows, slices):
    expected_row_number = (
        row_number().over(Window.orderBy("team", "place")).cast("bigint") + 2**40
    )
    with settings(spark, {"spark.sql.shuffle.partitions": str(slices)}):
        numbered_df = add_row_numbers(
            rows, ["team", "place"], "number", start=2**40 + 1
        )
    assert_same_rows(numbered_df, rows.select(expected_row_number.alias("number"), "*"))


def test_row_numbers_order_strings_by_code_point_with_nulls_first(spark):
    sorted_texts = [None, "", " a", "B", "a", "é", "Ａ", "😀"]
    texts_df = create_df(
        spark, "text string", [(text,) for text in reversed(sorted_texts)]
    )
    assert collect_sorted_rows(add_row_numbers(texts_df, ["text"], "number")) == list(
        enumerate(sorted_texts, start=1)
    )


@pytest.mark.parametrize("group", [["team"], []])
def test_window_columns_are_correct_across_partition_boundaries(rows, group):
    actual_df = add_window_columns(
        rows,
        group,
        ["place"],
        running={"so_far": "amount"},
        overall={"in_all": "amount"},
        previous={"before": "note"},
        following={"after": "note"},
    )
    group_window = Window.partitionBy(*group)
    ordered_window = group_window.orderBy("place")
    expected_df = rows.withColumns(
        {
            "so_far": F.sum("amount").over(ordered_window),
            "in_all": F.sum("amount").over(group_window),
            "before": lag("note").over(ordered_window),
            "after": lead("note").over(ordered_window),
        }
    )
    assert_same_rows(actual_df.select(*expected_df.columns), expected_df)


def test_rank_distinct_values_counts_preceding_rows(rows):
    team_window = Window.partitionBy("team")
    expected_df = rows.select(
        "team",
        "amount",
        count("*").over(Window.partitionBy("team", "amount")).alias("ties"),
        (rank().over(team_window.orderBy(desc("amount"))) - 1)
        .cast("bigint")
        .alias("ahead"),
        count("*").over(team_window).alias("group_rows"),
    )
    assert_same_rows(
        rank_distinct_values(rows, ["team"], "amount", descending=True),
        expected_df.distinct(),
    )


def test_first_and_last_per_key_preserve_nulls(spark):
    df = create_df(
        spark, "key int, place int, note string", [(1, 2, "later"), (1, 1, None)]
    )
    assert collect_sorted_rows(first_per_key(df, ["key"], "place", ["note"])) == [
        (1, None)
    ]
    assert collect_sorted_rows(last_per_key(df, ["key"], "place", ["note"])) == [
        (1, "later")
    ]


def test_sort_key_puts_nulls_last_in_both_directions(spark):
    sorted_rows = [
        (2**31 - 1, "a"),
        (0, "B"),
        (0, "a"),
        (0, None),
        (-(2**31), "a"),
        (None, "a"),
    ]
    df = create_df(spark, "amount int, name string", sorted_rows[::-1])
    assert df.orderBy(sort_key("-amount", "name")).collect() == sorted_rows
