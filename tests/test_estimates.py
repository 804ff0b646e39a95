"""Tests comparing approximate aggregates with exact results."""

from bisect import bisect_left, bisect_right

import pytest

from tests.support import collect_sorted_rows, run_sql
from tillroll.plans import estimates
from tillroll.plans.estimates.jobs import estimate_distinct_customers
from tillroll.plans.quality.sql import COLUMN_PROFILE


@pytest.fixture(params=["large_tables", "rough_tables", "empty_tables"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_per_column_are_within_tolerance(spark, tables):
    query = f"SELECT column_name, row_count - null_count, distinct_count FROM ({COLUMN_PROFILE})"
    approx_rows = collect_sorted_rows(estimates.approx_column_distincts(spark, tables))
    for approx, exact in zip(
        approx_rows, collect_sorted_rows(run_sql(tables, query)), strict=True
    ):
        assert approx[:2] == exact[:2]
        assert approx[2] == pytest.approx(exact[2], rel=0.03, abs=1)


def test_approx_customers_per_period_are_within_tolerance(spark, tables):
    query = """
        SELECT store_country, year(full_date) AS y, month(full_date) AS m,
               count(*), count(DISTINCT customer_id)
        FROM fact_sales JOIN dim_store USING (store_id) JOIN dim_date USING (date_id)
        WHERE customer_id IS NOT NULL AND full_date IS NOT NULL
        GROUP BY GROUPING SETS ((store_country, y, m), (store_country, y))
    """
    approx_rows = collect_sorted_rows(
        estimates.approx_customers_by_period(spark, tables)
    )
    for approx, exact in zip(
        approx_rows, collect_sorted_rows(run_sql(tables, query)), strict=True
    ):
        assert approx[:4] == exact[:4]
        assert approx[4] == pytest.approx(exact[4], rel=0.05, abs=1)


def test_loading_existing_customers_adds_facts_but_not_distinct_customers(
    spark, tiny_tables, lake
):
    before = collect_sorted_rows(
        estimates.approx_customers_by_period(spark, tiny_tables, lake.folder)
    )
    lake.append("customer_sketches", lake.read("customer_sketches"))
    after = collect_sorted_rows(
        estimate_distinct_customers(lake.read("customer_sketches"))
    )
    assert after == [
        (*period, 2 * fact_count, customer_count)
        for *period, fact_count, customer_count in before
    ]


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, tables):
    query = """
        SELECT store_country, list(revenue ORDER BY revenue)
        FROM fact_sales JOIN dim_store USING (store_id) WHERE revenue IS NOT NULL GROUP BY ALL
    """
    revenues_by_country = dict(collect_sorted_rows(run_sql(tables, query)))
    approx_rows = collect_sorted_rows(estimates.approx_revenue_quantiles(spark, tables))
    assert [row[:2] for row in approx_rows] == [
        (name, len(revenues)) for name, revenues in revenues_by_country.items()
    ]
    for country, count, *quantiles in approx_rows:
        for probability, amount in zip((0.5, 0.9, 0.99), quantiles):
            assert amount in revenues_by_country[country]
            assert (
                bisect_left(revenues_by_country[country], amount)
                <= (probability + 0.005) * count
            )
            assert (
                bisect_right(revenues_by_country[country], amount)
                >= (probability - 0.005) * count
            )
