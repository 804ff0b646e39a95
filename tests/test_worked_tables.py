"""Tests for warehouse tables, dimensions and reports on small inputs with hand-computed results."""

from datetime import date
from decimal import Decimal

from tests.support import table
from tillroll.plans import reports, star, warehouse

PRODUCTS = table(
    "product_id product_name product_category product_reviews",
    (1, "ball", "toy", 5),
    (1, "ball", "toy", 9),
    (2, "bone", None, None),
    (3, "cage", "home", 70),
)
PRODUCT_FACTS = table(
    "product_id quantity revenue review_rating",
    (1, 2, 10, 4.0),
    (1, -1, -5, 4.25),
    (2, None, None, 5.0),
    (2, None, None, float("nan")),
    (9, 7, 70, 1.0),
    (None, 7, 70, 1.0),
)


def test_norm_seller_keeps_first_row_per_id_even_with_nulls(result):
    sales = table(
        "sale_seller_id seller_first_name seller_last_name",
        ("007", None, "é" * 51),
        ("7", "Later", "Later"),
        ("7.5", "Unreadable", None),
        ("8", "", " kept "),
    )
    assert [row[:3] for row in result(warehouse.norm_seller, staged_sales=sales)] == [
        (7, None, "é" * 50),
        (8, "", " kept "),
    ]


def test_norm_product_casts_columns_without_truncating_description(result):
    sales = table(
        """sale_product_id product_price product_quantity product_description product_rating
        product_release_date product_expiry_date""",
        ("1", "-2.345", "many", "d" * 5_000, "4.25", "2/29/2024", "2/30/2024"),
    )
    (product,) = result(warehouse.norm_product, staged_sales=sales)
    non_null_values = [value for value in product if value is not None]
    assert non_null_values == [
        1,
        Decimal("-2.35"),
        "d" * 5_000,
        Decimal("4.3"),
        date(2024, 2, 29),
    ]


def test_norm_sale_assigns_ids_in_load_order_and_keeps_all_rows(result):
    sales = table(
        "row_id id sale_date sale_quantity sale_total_price",
        (30, "1", "1/2/2024", "0", "99999999.995"),
        (10, "2", "13/1/2024", "-1", "0.005"),
        (20, None, None, None, None),
    )
    assert result(warehouse.norm_sale, staged_sales=sales) == [
        (1, None, None, None, None, -1, Decimal("0.01")),
        (2, None, None, None, None, None, None),
        (3, date(2024, 1, 2), None, None, None, 0, None),
    ]


def test_stores_and_suppliers_are_deduplicated_after_truncation(result):
    sales = table(
        "store_state supplier_phone",
        ("Queensland North", "1" * 21),
        ("Queensland South", "1" * 20),
        ("", None),
        (None, None),
    )
    stores = result(warehouse.norm_store, staged_sales=sales)
    assert [(row[0], row[4]) for row in stores] == [
        (1, None),
        (2, ""),
        (3, "Queensland"),
    ]
    suppliers = result(warehouse.norm_supplier, staged_sales=sales)
    assert [(row[0], row[4]) for row in suppliers] == [(1, None), (2, "1" * 20)]


def test_sale_detail_and_category_revenue_use_first_attributes_per_id(result):
    sales = table(
        """sale_customer_id customer_first_name sale_product_id product_name product_category
        sale_total_price""",
        ("1", "Ann", "none", "lost", "lost", "100"),
        ("01", "Other", "5", "ball", "toy", "2.50"),
        ("2", "Ben", "5", "renamed", "food", "-1"),
        (None, None, "6", "bone", None, "free"),
    )
    assert result(warehouse.sale_detail, staged_sales=sales) == [
        (2, "Ann", "ball", Decimal("2.50")),
        (3, "Ben", "ball", Decimal("-1.00")),
    ]
    revenue = result(warehouse.warehouse_category_revenue, staged_sales=sales)
    assert revenue == [(None, None), ("toy", 1.5)]


def test_name_bridge_size_is_product_of_duplicate_name_counts(result):
    sales = table(
        "supplier_name supplier_phone store_name store_phone",
        ("Acme", "1", "Paws", "7"),
        ("Acme", "2", "Paws", "8"),
        ("Acme", "2", "Paws", None),
        ("Bolt", "3" * 21, "Paws", "7"),
    )
    sizes = result(warehouse.bridge_size_check, staged_sales=sales)
    assert sizes == [("name", 2, 9, 6), ("phone", 3, 2, 1)]


def test_dimensions_keep_all_variants_and_assign_surrogate_keys_nulls_first(result):
    sales = table(
        "sale_customer_id customer_country sale_product_id product_reviews supplier_name",
        (1, "Peru", 5, 10, "acme"),
        (1, "peru", 5, 11, "Zeta"),
        (1, "Peru", 5, 10, "acme"),
        (None, None, None, None, None),
    )
    customers = result(star.star_dim_customer, flat_sales=sales)
    assert [(row[0], row[3]) for row in customers] == [
        (None, None),
        (1, "Peru"),
        (1, "peru"),
    ]
    products = result(star.star_dim_product, flat_sales=sales)
    assert [(row[0], row[4]) for row in products] == [(None, None), (5, 10), (5, 11)]
    suppliers = result(star.star_dim_supplier, flat_sales=sales)
    assert [row[:2] for row in suppliers] == [(1, None), (2, "Zeta"), (3, "acme")]


def test_duplicate_product_id_in_dimension_doubles_sales(result):
    actual = result(
        reports.report_popular_products, dim_product=PRODUCTS, fact_sales=PRODUCT_FACTS
    )
    assert actual == [(1, "ball", "toy", 2, 10.0), (2, "bone", None, None, None)]


def test_mean_ratings_round_half_up_and_ignore_nan(result):
    actual = result(
        reports.report_product_ratings, dim_product=PRODUCTS, fact_sales=PRODUCT_FACTS
    )
    assert actual == [(1, "ball", "toy", 4.13, 9), (2, "bone", None, 5.0, None)]


def test_top_reviews_ranks_only_sold_products_with_review_counts(result):
    actual = result(
        reports.report_top_reviews, dim_product=PRODUCTS, fact_sales=PRODUCT_FACTS
    )
    assert actual == [(1, "ball", "toy", 9, 4.13, 10.0)]


def test_customer_with_two_countries_is_counted_in_both(result):
    customers = [(1, "Peru"), (1, "Chad"), (2, "Peru"), (3, None), (4, "Fiji")]
    actual = result(
        reports.report_customers_by_country,
        dim_customer=table("customer_id customer_country", *customers),
        fact_sales=table(
            "customer_id revenue", (1, 10), (1, 20), (2, 60), (3, None), (None, 5)
        ),
    )
    assert actual == [
        (None, 1, None, None),
        ("Chad", 1, 30.0, 15.0),
        ("Peru", 2, 90.0, 30.0),
    ]


def test_monthly_trends_count_non_null_transaction_ids_and_exclude_null_years(result):
    facts = [
        (1, 7, 10, 1),
        (2, 7, None, 2),
        (2, None, 20, None),
        (3, 8, 1, 1),
        (4, 9, 1, 1),
    ]
    actual = result(
        reports.report_monthly_trends,
        dim_date=table(
            "date_id year month", (1, 2024, 1), (2, 2024, 1), (3, 2024), (4, None, 1)
        ),
        fact_sales=table("date_id transaction_id revenue quantity", *facts),
    )
    assert actual == [(2024, None, 1, 1.0, 1.0, 1), (2024, 1, 2, 30.0, 15.0, 3)]


def test_stores_by_location_counts_only_stores_with_sales(result):
    stores = [
        (1, "Peru", "Lima"),
        (2, "Peru", "Lima"),
        (3, "Peru", "Lima"),
        (4, "Peru", None),
    ]
    facts = [(1, 7, 10), (1, 7, -3), (2, None, 5), (4, 8, None), (5, 9, 99)]
    actual = result(
        reports.report_stores_by_location,
        dim_store=table("store_id store_country store_city", *stores),
        fact_sales=table("store_id transaction_id revenue", *facts),
    )
    assert actual == [("Peru", None, 1, None, 1), ("Peru", "Lima", 2, 12.0, 2)]
