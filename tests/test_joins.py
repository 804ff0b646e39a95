"""Tests that skew joins return the same rows as plain joins and balance work across tasks."""

import random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from tests.support import assert_same_rows, create_df
from tillroll.operators.lookup import Lookup, join_null_safe, join_lookup, join_lookups
from tillroll.operators.many_to_many import join_many_to_many

pytestmark = pytest.mark.usefixtures("as_if_large")


def largest_task_share(df: DataFrame) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def rows(spark):
    rng = random.Random(2)
    keys = [-(2**63)] * 800 + [None] * 400 + [rng.randrange(100) for _ in range(400)]
    values = [(i, key, rng.choice("aab")) for i, key in enumerate(keys)]
    return create_df(spark, "number int, key bigint, kind string", values)


@pytest.fixture
def table(spark):
    keys = [-(2**63), -(2**63), None, *range(50)]
    return create_df(
        spark, "key bigint, place int", [(key, i) for i, key in enumerate(keys)]
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(rows, table, how):
    assert_same_rows(
        join_lookup(rows, table, ["key"], how), rows.join(table, "key", how)
    )
    null_safe_df = join_lookup(rows, table, ["key"], how, nulls_match=True)
    assert_same_rows(null_safe_df, join_null_safe(rows, table, ["key"], how))


def test_hot_key_is_distributed_across_partitions(rows, table):
    assert largest_task_share(rows.join(table, "key", "left")) > 0.6
    assert largest_task_share(join_lookup(rows, table, ["key"])) < 0.35


def test_multiple_lookups_are_salted_independently(spark, rows, table):
    kinds_df = create_df(
        spark, "kind string, name string", [("a", "common"), ("c", "unused")]
    )
    joined_df = join_lookups(rows, [Lookup(table, ["key"]), Lookup(kinds_df, ["kind"])])
    assert_same_rows(
        joined_df, rows.join(table, "key", "left").join(kinds_df, "kind", "left")
    )
    assert largest_task_share(joined_df) < 0.35


def test_int_and_bigint_join_keys_match(spark):
    input_df = create_df(spark, "key int, number int", [(7, i) for i in range(200)])
    lookup_df = create_df(
        spark, "key bigint, name string", [(7, "seven"), (2**40, "too wide")]
    )
    assert join_lookup(input_df, lookup_df, ["key"], "inner").count() == 200


@pytest.mark.parametrize("height, width", [(60, 50), (1, 3_000), (1_500, 2)])
def test_many_to_many_join_distributes_hot_key_across_partitions(spark, height, width):
    def create_skewed_df(name: str, hot_key_rows: int) -> DataFrame:
        phones = ["shared"] * hot_key_rows + ["rare", None, name]
        return create_df(spark, f"{name} int, phone string", list(enumerate(phones)))

    sellers_df = create_skewed_df("seller", height)
    stores_df = create_skewed_df("store", width)
    joined_df = join_many_to_many(sellers_df, stores_df, ["phone"])
    assert_same_rows(joined_df, sellers_df.join(stores_df, "phone"))
    assert largest_task_share(joined_df) < 0.25
