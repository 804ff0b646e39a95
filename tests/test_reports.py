"""Report edge cases, tested on star schemas small enough to verify by hand."""

from decimal import Decimal
from itertools import product

from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    create_df,
    collect_sorted_rows,
    run_sql,
    table,
    write_tables,
)
from tillroll.functions.measures import mean_rating, money_sum
from tillroll.plans import marts, reports
from tillroll.plans.marts import sql as marts_sql


def test_money_sum_is_exact_to_the_cent(spark):
    amounts = [
        "99999999.99",
        "-99999999.99",
        "0.01",
        "-0.01",
        "1000.00",
        "-999.99",
        "0.29",
        "4.35",
    ]
    rows = [
        (group, Decimal(amount))
        for group in range(9)
        for amount in amounts[group:] * 1001
    ]
    payments_df = create_df(
        spark, "kind int, paid decimal(10,2)", [*rows, (0, None), (9, None)]
    )
    assert_same_rows(
        payments_df.groupBy("kind").agg(money_sum("paid").alias("paid")),
        payments_df.groupBy("kind").agg(F.sum("paid").alias("paid")),
    )


def test_mean_rating_is_exact_for_mixed_decimal_places(spark):
    ratings = [
        (1, 4.1),
        (1, 4.11),
        (2, 1.0),
        (2, 1.007),
        (2, 1.008),
        (2, float("nan")),
        (3, None),
    ]
    ratings_df = create_df(spark, "product int, rating double", ratings)
    means_df = ratings_df.groupBy("product").agg(mean_rating("rating"))
    assert collect_sorted_rows(means_df) == [(1, 4.11), (2, 1.01), (3, None)]


def test_mean_rating_includes_very_large_finite_values(spark):
    ratings = [(1, 4.0), (1, 2e10), (1, float("inf")), (2, 1.5e308), (2, 1.5e308)]
    ratings_df = create_df(spark, "product int, rating double", ratings)
    means_df = ratings_df.groupBy("product").agg(mean_rating("rating"))
    assert collect_sorted_rows(means_df) == [(1, 10_000_000_002.0), (2, 1.5e308)]


def test_top_stores_breaks_ties_by_lowest_id_and_sorts_nulls_last(spark, tmp_path):
    tables = write_tables(
        tmp_path,
        dim_store=[{"store_id": store_id} for store_id in range(8)],
        fact_sales=[
            {"store_id": n, "revenue": Decimal(-5) if n else None} for n in range(8)
        ],
    )
    top_stores = reports.report_top_stores(spark, tables).collect()
    assert [row.store_id for row in top_stores] == [1, 2, 3, 4, 5]


def test_join_fan_out_multiplies_measures_but_not_transaction_count(spark, tmp_path):
    product_row = {"product_id": 1, "product_category": "Food"}
    tables = write_tables(
        tmp_path,
        dim_product=[
            {**product_row, "product_reviews": 1},
            {**product_row, "product_reviews": 2},
        ],
        fact_sales=[
            {
                "transaction_id": 9,
                "product_id": 1,
                "revenue": Decimal(10),
                "quantity": 3,
            }
        ],
    )
    assert collect_sorted_rows(reports.report_revenue_by_category(spark, tables)) == [
        ("Food", 20.0, 6, 1)
    ]


def test_unit_price_excludes_zero_and_null_quantities(spark, tmp_path):
    sales = [
        {"supplier_id": 1, "revenue": Decimal(12), "quantity": n}
        for n in (0, 2, 3, None)
    ]
    tables = write_tables(tmp_path, dim_supplier=[{"supplier_id": 1}], fact_sales=sales)
    assert collect_sorted_rows(reports.report_suppliers_by_country(spark, tables)) == [
        (None, 1, 48.0, 5.0)
    ]


def test_full_name_is_null_when_last_name_is_missing(spark, tmp_path):
    customer = {"customer_id": 1, "customer_first_name": "Ada"}
    tables = write_tables(
        tmp_path, dim_customer=[customer], fact_sales=[{"customer_id": 1}]
    )
    assert collect_sorted_rows(reports.report_top_customers(spark, tables)) == [
        (1, None, None, None, 0, None)
    ]


def test_ratings_round_by_decimal_representation(spark, tmp_path):
    ratings = [1.005, 4.35, 4.25, float("nan"), float("inf"), None]
    tables = write_tables(
        tmp_path,
        dim_product=[{"product_id": product_id} for product_id in range(len(ratings))],
        fact_sales=[
            {"product_id": n, "review_rating": rating}
            for n, rating in enumerate(ratings)
        ],
    )
    rating_groups_df = reports.report_rating_sales_corr(spark, tables).select(
        "rating_group"
    )
    assert collect_sorted_rows(rating_groups_df) == [(1.0,), (4.3,), (4.4,)]
    lowest_rated = reports.lowest_rated_products(spark, tables).collect()
    assert [row.avg_rating for row in lowest_rated] == [1.01, 4.25, 4.35]


def test_cube_subtotals_count_distinct_customers(spark, tmp_path):
    visits = [(1, 1), (1, 2), (2, 2), (None, 1)]
    tables = write_tables(
        tmp_path,
        dim_store=[{"store_id": 1, "store_country": "Peru"}, {"store_id": 2}],
        fact_sales=[
            {"customer_id": customer, "store_id": store} for customer, store in visits
        ],
    )
    by_country_df = marts.sales_cube(spark, tables).filter("rolled_up >= 6")
    assert collect_sorted_rows(
        by_country_df.select("rolled_up", "store_country", "customer_count")
    ) == [
        (6, None, 2),
        (6, "Peru", 1),
        (7, None, 2),
    ]


def test_cube_keeps_duplicate_facts_and_null_or_unmatched_keys(spark, tmp_path):
    ids = [1, 2, 99, None]
    keys = ("customer_id", "date_id", "product_id", "store_id")
    facts = [dict(zip(keys, row)) for row in product(ids, repeat=4)][::3]
    products = [(1, "Toy"), (1, "Food"), (2, None), (2, ""), (None, "Cage")]
    tables = write_tables(
        tmp_path,
        dim_date=table("date_id year", (1, 2023), (2, 2024)),
        dim_product=table("product_id product_category", *products),
        dim_store=table("store_id store_country", (1, "Peru"), (2, "peru")),
        fact_sales=facts * 2
        + [{**fact, "revenue": Decimal("0.10")} for fact in facts[::5]]
        + [{}],
    )
    assert_same_rows(
        marts.sales_cube(spark, tables), run_sql(tables, marts_sql.SALES_CUBE)
    )
