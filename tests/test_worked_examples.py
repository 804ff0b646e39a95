"""Tests for marts, quality checks and bridge tables on small inputs with hand-computed results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    settings,
    stopped_at,
    table,
    write_tables,
)
from tillroll.errors import DataCheckError
from tillroll.plans import (
    exchange,
    incremental,
    marts,
    quality,
    reports,
    star,
    warehouse,
)
from tillroll.plans.star import dimensions
from tillroll.plans.star.build import build_facts_by_supplier_name
from tillroll.schema import STAR_SCHEMAS
from tillroll.sources.lake import Lake

JANUARY, FEBRUARY, MARCH, APRIL = (date(2024, month, 1) for month in (1, 2, 3, 4))


def make_dated_fact_tables(key_column: str, *facts: tuple) -> dict:
    """Build fact_sales and dim_date from (key value, date, revenue) tuples."""
    dates_by_id = {day.toordinal(): day for _, day, _ in facts}
    rows = [(key, day.toordinal(), revenue) for key, day, revenue in facts]
    return {
        "fact_sales": table(f"{key_column} date_id revenue", *rows),
        "dim_date": table("date_id full_date", *dates_by_id.items()),
    }


def test_return_rate_is_relative_to_units_sold(result):
    facts = [
        (1, 4, 40),
        (1, -1, -10),
        (1, None, -5),
        (2, -2, None),
        (3, 0, 0),
        (None, -1, -1),
    ]
    actual = result(
        marts.product_returns, fact_sales=table("product_id quantity revenue", *facts)
    )
    assert actual == [(1, 4, 1, 10.0, 0.25), (2, 0, 2, 0.0, None)]


def test_discounts_include_free_items_and_exclude_returns(result):
    sales = table(
        "product_category sale_date product_price sale_quantity sale_total_price",
        ("Toy", "1/31/2024", 10, 3, 30),
        (" toy ", "1/1/2024", 10, 1, 0),
        ("toy", "1/1/2024", 10, 1, -10),
        ("toy", "n/a", 10, 1, 1),
        (None, "2/1/2024", 10, 1, 15),
    )
    assert result(marts.category_discounts, flat_sales=sales) == [
        (None, FEBRUARY, 1, 0, 10.0, 15.0, -0.5),
        ("toy", JANUARY, 2, 1, 40.0, 30.0, 0.25),
    ]


def test_stock_expiry_risk_uses_exactly_90_days_of_sales(result):
    sales = table(
        "sale_product_id sale_date sale_quantity "
        "product_quantity product_price product_expiry_date",
        (1, "3/3/2024", 900),
        (1, "3/4/2024", 9, 10, 2, "7/1/2024"),
        (2, "6/1/2024", 90, 30, 2, "7/1/2024"),
        (3, "6/1/2024", 90, 4, None, "5/31/2024"),
        (4, "6/1/2024", 1, 99, 2, None),
    )
    actual = result(marts.stock_expiry_risk, flat_sales=sales)
    assert actual == [(1, 10, 9, 30, 7, 14.0), (3, 4, 90, -1, 4, None)]


def test_tied_customers_share_the_lower_score(result):
    facts = [(1, JANUARY, None), (2, JANUARY, 5), (3, FEBRUARY, 5), (3, JANUARY, None)]
    assert result(
        marts.customer_value,
        **make_dated_fact_tables("customer_id", *facts, (None, APRIL, 9)),
    ) == [
        (1, 31, 1, 0.0, None, 1, 1, 1),
        (2, 31, 1, 5.0, 5.0, 1, 1, 2),
        (3, 0, 2, 5.0, 5.0, 4, 4, 2),
    ]


def test_cohort_retention_counts_distinct_customers_per_calendar_month(result):
    facts = [
        (1, date(2024, 1, 31), 1),
        (1, FEBRUARY, 2),
        (1, FEBRUARY, 2),
        (2, JANUARY, None),
    ]
    assert result(
        marts.customer_cohort_retention, **make_dated_fact_tables("customer_id", *facts)
    ) == [
        (JANUARY, 0, 2, 2, 1.0, 1.0),
        (JANUARY, 1, 2, 1, 0.5, 4.0),
    ]


def test_monthly_growth_requires_nonzero_revenue_in_previous_month(result):
    previous_april = date(2023, 4, 1)
    facts = [(1, previous_april, 4), (1, JANUARY, 0), (1, FEBRUARY, 5), (1, APRIL, 10)]
    assert result(
        marts.category_monthly_growth, **make_dated_fact_tables("product_id", *facts)
    ) == [
        (None, previous_april, 4.0, 4.0, None, None),
        (None, JANUARY, 0.0, 0.0, None, None),
        (None, FEBRUARY, 5.0, 5.0, None, None),
        (None, APRIL, 10.0, 15.0, None, 2.5),
    ]


def test_rolling_revenue_uses_7_and_28_day_windows(result):
    revenue_by_offset = {0: 1, 6: 2, 7: 4, 27: None, 28: 8}
    facts = [
        (1, JANUARY + timedelta(days), revenue)
        for days, revenue in revenue_by_offset.items()
    ]
    actual = result(
        marts.store_rolling_revenue, **make_dated_fact_tables("store_id", *facts)
    )
    expected = [(1, 1, 1, 1), (2, 3, 3, 2), (4, 6, 7, 3), (0, 0, 7, 4), (8, 8, 14, 4)]
    assert [row[2:] for row in actual] == expected


def test_correlation_is_null_for_constant_rating(result, as_if_large):
    facts = [(n, 4.9, n % 13, n % 7) for n in range(700)]
    sales = table("product_id review_rating quantity revenue", *facts)
    assert result(marts.rating_units_correlation, fact_sales=sales) == [
        (700, None, None, None)
    ]


def test_history_versions_reverted_values_and_keeps_last_row_per_timestamp(result):
    day1, day2, day3, day4 = (datetime(2024, 1, day) for day in (1, 2, 3, 4))
    sales = table(
        "sale_customer_id sale_product_id loaded_at customer_country product_price",
        (7, 7, day1, "Chad", 9),
        (7, 7, day1, "Peru", 1),
        (7, 7, day2, None, None),
        (7, 7, day3, "Peru", 1),
        (7, 7, day4, "Peru", 2),
    )
    assert result(incremental.customer_history, flat_sales=sales) == [
        (7, 1, None, None, "Peru", day1, day2, False),
        (7, 2, None, None, None, day2, day3, False),
        (7, 3, None, None, "Peru", day3, None, True),
    ]
    prices = result(incremental.product_price_history, flat_sales=sales)
    assert prices == [(7, 1, 1, day1, day4, False), (7, 2, 2, day4, None, True)]


def test_key_dependency_check_does_not_treat_null_as_conflict(result):
    sellers = [(1, "a"), (1, "A"), (1, None), (2, "b"), (2, None), (None, "c")]
    sales = table("sale_seller_id seller_email", *sellers)
    actual = result(quality.key_dependency_check, flat_sales=sales)
    assert [row for row in actual if row[3]] == [
        ("sale_seller_id", "seller_email", 2, 1, 3)
    ]


def test_sale_rules_accept_boundary_values_and_skip_missing_values(result):
    sales = table(
        "sale_date product_expiry_date product_rating sale_total_price",
        ("1/2/2024", "1/2/2024", 5, 1),
        ("1/3/2024", "1/2/2024", Decimal("5.1"), 2),
        ("6/2/2024", "never", None, None),
    )
    assert [
        row for row in result(quality.sale_rule_check, flat_sales=sales) if row[1]
    ] == [
        ("rating_off_the_scale", 2, 1, 2.0),
        ("sold_after_expiry", 2, 1, 2.0),
        ("sold_after_loading", 3, 1, 0.0),
    ]


def test_load_lateness_uses_lower_median(result):
    sale_dates = ["6/2/2024", "6/1/2024", "5/30/2024", "5/1/2024", "n/a"]
    actual = result(
        quality.load_lateness, flat_sales=[{"sale_date": day} for day in sale_dates]
    )
    assert actual == [(date(2024, 6, 1), 4, 0, 31, 31)]


def test_row_counts_include_empty_tables_and_all_null_rows(result):
    counts = dict(result(quality.table_row_counts, fact_sales=[{}, {}]))
    assert counts == dict.fromkeys(STAR_SCHEMAS, 0) | {"fact_sales": 2}


def test_bridges_link_all_phone_matches_and_skip_null_phones(result):
    sales = table(
        "sale_seller_id store_name store_phone supplier_name supplier_phone",
        (" 07", "A", "1", "X", "9"),
        ("n/a", "B", "1", "Y", None),
        ("8", "C", None, "Z", "9"),
    )
    sellers = result(warehouse.bridge_seller_store, staged_sales=sales)
    assert [row[:2] for row in sellers] == [(7, 1), (7, 2)]
    suppliers = result(warehouse.bridge_supplier_store, staged_sales=sales)
    assert [row[:2] for row in suppliers] == [(1, 1), (1, 2), (3, 1), (3, 2)]


SMALL_WAREHOUSE = {
    "wh_seller": table("seller_id seller_last_name", (1, "Roe")),
    "wh_product": table("product_id product_name", (1, "Bone")),
    "wh_store": table("store_id store_name", (1, "A"), (2, "A")),
    "wh_store_link": table("store_id seller_id", (1, 1), (2, 1), (99, 1), (99, 2)),
    "wh_sale": table(
        "sale_id sale_seller_id sale_product_id sale_date sale_total_price",
        (1, 1, 1, MARCH, 9),
        (2, 1, 1, MARCH, None),
        (3, 2, 1, None, -4),
    ),
}


def test_sale_is_split_across_known_stores_or_left_unallocated(result):
    assert result(warehouse.warehouse_store_allocation, **SMALL_WAREHOUSE) == [
        (None, None, None, None, None, 1.0, -4.0),
        (1, 2024, "A", None, None, 1.0, 4.5),
        (2, 2024, "A", None, None, 1.0, 4.5),
    ]


def test_graph_export_excludes_relationships_with_missing_nodes(spark, tmp_path, lake):
    tables = write_tables(tmp_path / "tables", **SMALL_WAREHOUSE)
    assert collect_sorted_rows(
        exchange.warehouse_graph_export(spark, tables, lake.folder)
    ) == [
        ("SOLD", 1, 1, "Roe", "Bone", 2, 9.0),
        ("WORKS_AT", 1, 1, "Roe", "A", None, None),
        ("WORKS_AT", 1, 2, "Roe", "A", None, None),
    ]
    excluded_counts = dict(lake.read("left_out_counts").collect())
    assert excluded_counts == {"WORKS_AT": 2, "DELIVERS_TO": 0, "BOUGHT": 1, "SOLD": 1}


def test_star_repair_is_idempotent(spark, tmp_path, lake):
    tables = write_tables(
        tmp_path / "tables",
        dim_product=table(
            "product_id product_name", (1, None), (1, "b"), (1, "a"), (None, "c")
        ),
        dim_date=table("date_id full_date", (5, MARCH), (3, MARCH), (7, None)),
        fact_sales=table(
            "product_id date_id revenue", (1, 5, 2), (1, 3, 2), (8, None, None)
        ),
    )
    repaired_df = star.star_repair(spark, tables, lake.folder)
    assert collect_sorted_rows(
        repaired_df.filter("table_name IN ('dim_date', 'dim_product')")
    ) == [
        ("dim_date", -1, None, True, 0, 1, 0.0),
        ("dim_date", 3, "2024-03-01", False, 1, 2, 4.0),
        ("dim_date", 7, None, False, 0, 0, 0.0),
        ("dim_product", 1, "a", False, 2, 2, 4.0),
        ("dim_product", 8, None, True, 0, 1, 0.0),
    ]
    reasons = collect_sorted_rows(
        lake.read("dim_product_dropped").select("product_name", "reason")
    )
    assert reasons == [(None, "repeated_id"), ("b", "repeated_id"), ("c", "null_id")]
    rerun_lake = Lake(spark, tmp_path / "again")
    star.star_repair(spark, lake.folder, rerun_lake.folder)
    for name in STAR_SCHEMAS:
        assert_same_rows(rerun_lake.read(name), lake.read(name))


def test_report_fails_on_partially_rebuilt_star_schema(spark, tiny_tables, lake):
    star.star_build(spark, tiny_tables, lake.folder)
    with stopped_at("dim_store", finished=True):
        star.star_build(spark, tiny_tables, lake.folder)
    with pytest.raises(DataCheckError, match="half written"):
        reports.report_yearly_revenue(spark, lake.folder)


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_skewed_supplier_name_join_is_spread_across_partitions(
    spark, tmp_path, broadcast_limit
):
    sales = [{"supplier_name": "Acme", "supplier_city": str(n)} for n in range(2_000)]
    sales_df = Lake(spark, write_tables(tmp_path, flat_sales=[*sales, {}])).read(
        "flat_sales"
    )
    dimension_dfs = {
        "dim_store": dimensions.store_dimension(sales_df),
        "dim_date": dimensions.date_dimension(sales_df),
        "dim_supplier": dimensions.supplier_dimension(sales_df),
    }
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        facts_df = build_facts_by_supplier_name(sales_df, dimension_dfs)
        partition_sizes = [
            count
            for _, count in facts_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 4_000_001 and max(partition_sizes) < 1_000_000
