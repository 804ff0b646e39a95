"""Tests for query plan properties that matter at scale but do not show in small-table results."""

import re

import pytest

from tests.support import settings
from tillroll.plans import marts, quality, reports
from tillroll.plans.ingest.typed_load import parse_typed_rows
from tillroll.plans.warehouse.typed import with_declared_types
from tillroll.session import WIDE_ROW_SETTINGS, unless_set
from tillroll.sources.drop_folder import split_into_chunks, read_drop_folder
from tillroll.sources.lake import Lake


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


@pytest.mark.parametrize(
    "name", sorted(set(reports.__all__) - {"report_top_suppliers"})
)
def test_reports_do_not_force_dimension_broadcast(spark, tiny_tables, plan_of, name):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = plan_of(getattr(reports, name)(spark, tiny_tables))
    assert not re.search("Broadcast|Cartesian|SinglePartition|Python", plan)


def test_top_n_aggregates_before_join_and_prunes_columns(spark, tiny_tables, plan_of):
    plan = plan_of(reports.report_top_products(spark, tiny_tables))
    assert re.search(
        r"TakeOrderedAndProject.*Join.*HashAggregate.*Scan parquet", plan, re.DOTALL
    )
    assert (
        "ReadSchema: struct<product_id:bigint,revenue:decimal(10,2),quantity:int>"
        in plan
    )
    assert "PushedFilters: [IsNotNull(product_id)]" in plan


def test_parsing_and_casting_avoid_shuffles_and_python_udfs(
    spark, tiny_tables, plan_of
):
    loaded_df = parse_typed_rows(
        split_into_chunks(read_drop_folder(spark, tiny_tables))
    )
    typed_df = with_declared_types(Lake(spark, tiny_tables).read("staged_sales"))
    assert not re.search("Exchange|Python", plan_of(loaded_df) + plan_of(typed_df))


@pytest.mark.parametrize(
    "job", [marts.product_revenue_concentration, marts.seller_ranking]
)
def test_global_ranking_avoids_single_partition(spark, tiny_tables, plan_of, job):
    assert "SinglePartition" not in plan_of(job(spark, tiny_tables))


def test_top_n_per_group_applies_limit_before_shuffle(spark, tiny_tables, plan_of):
    assert "row_number(), 10, Partial" in plan_of(
        marts.top_products_per_store(spark, tiny_tables)
    )


@pytest.mark.parametrize(
    "job, table",
    [
        (quality.star_foreign_key_check, "fact_sales"),
        (marts.sales_cube, "fact_sales"),
        (quality.column_profile, "staged_sales"),
    ],
)
def test_large_table_is_scanned_once(spark, tiny_tables, plan_of, job, table):
    assert plan_of(job(spark, tiny_tables)).count(f"{table}.parquet") == 1


def test_cube_shuffle_by_customer_carries_only_grouping_keys_and_sums(
    spark, tiny_tables, plan_of
):
    customer_shuffle_pattern = (
        r"Exchange\nInput \[(\d+)\].*\nArguments: hashpartitioning\(customer_id"
    )
    assert re.findall(
        customer_shuffle_pattern, plan_of(marts.sales_cube(spark, tiny_tables))
    ) == ["7"]


def test_codegen_method_limit_is_temporary_and_respects_session_config(spark, lake):
    ((conf_key, limit),) = WIDE_ROW_SETTINGS.items()
    with unless_set(spark, WIDE_ROW_SETTINGS):
        lake.replace("numbers", spark.range(1))
        assert spark.conf.get(conf_key) == limit
    assert spark.conf.get(conf_key, None) is None
    with settings(spark, {conf_key: "20000"}), unless_set(spark, WIDE_ROW_SETTINGS):
        assert spark.conf.get(conf_key) == "20000"
