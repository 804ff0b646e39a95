"""Tests for profiling, entity resolution and basket analysis against hand-computed results.

All email addresses and phone numbers are synthetic.
"""

from datetime import date

import pytest

from tests.support import table
from tillroll.plans import networks, quality


def make_basket_tables(*baskets: list[int]) -> dict:
    """Build fact_sales and dim_date with one basket per customer, all on the same date."""
    facts = [
        (customer, 1, 1, item)
        for customer, basket in enumerate(baskets)
        for item in basket
    ]
    return {
        "fact_sales": table("customer_id store_id date_id product_id", *facts),
        "dim_date": table("date_id full_date", (1, date(2024, 1, 1))),
    }


def rows_for_column(rows: list[tuple], column_name: str) -> list[tuple]:
    return [row[1:] for row in rows if row[0] == column_name]


def test_length_histogram_includes_null_in_top_ten_lengths(result):
    names = [None, "😀" * 11, *("x" * length for length in range(12))]
    actual = result(
        quality.column_length_histogram, staged_sales=table("store_name", *zip(names))
    )
    assert rows_for_column(actual, "store_name") == [
        (None, 0),
        *((n, 1) for n in range(3, 11)),
        (11, 2),
    ]


def test_null_ranks_first_among_longest_values_and_last_among_shortest(result):
    sales = table("store_name", *zip(["b", "B", "b", "", None]))
    assert rows_for_column(
        result(quality.column_extreme_values, staged_sales=sales), "store_name"
    ) == [
        ("longest", 1, None, None),
        ("longest", 2, "B", 1),
        ("longest", 3, "b", 1),
        ("longest", 4, "", 0),
        ("shortest", 1, "", 0),
        ("shortest", 2, "B", 1),
        ("shortest", 3, "b", 1),
        ("shortest", 4, None, None),
    ]


def test_infers_widest_column_type_across_files(result):
    values = [
        ("a", "2147483647"),
        ("a", ""),
        ("b", "2147483648"),
        ("c", " 1.5 "),
        ("d", None),
    ]
    actual = result(
        quality.infer_column_types, staged_sales=table("source_file id", *values)
    )
    assert [row for row in actual if row[1] == "id"] == [
        ("a", "id", 1, "int", "double"),
        ("b", "id", 1, "bigint", "double"),
        ("c", "id", 1, "double", "double"),
        ("d", "id", 0, None, "double"),
    ]
    assert ("a", "store_name", 0, None, "string") in actual


def test_store_variants_count_empty_strings_but_not_nulls(result):
    cities_by_store = {
        "Paws": ["Lima", "Lima", ""],
        "Fins": ["Oslo", None],
        None: ["Lima", "Oslo"],
    }
    rows = [(name, city) for name, cities in cities_by_store.items() for city in cities]
    sales = table("store_name store_city", *rows)
    actual = result(quality.store_attribute_variants, staged_sales=sales)
    assert actual == [("Paws", 0, 2, 0, 0, 0, 0, 3)]


def test_reconciliation_flags_supplier_name_collision_across_files(result):
    sales = table(
        "source_file supplier_name supplier_city sale_total_price sale_quantity",
        ("a", "Acme", "Lima", 10, 1),
        ("b", "Acme", None, None, None),
        ("c", None, "Lima", 3, 1),
        ("c", None, "Oslo", 4, 1),
    )
    assert result(quality.fact_source_reconciliation, flat_sales=sales) == [
        ("a", 1, 2, 10.0, 20.0, 1, 2, False),
        ("b", 1, 2, 0.0, 0.0, 0, 0, False),
        ("c", 2, 2, 7.0, 7.0, 2, 2, True),
    ]


def test_customers_are_linked_transitively_by_non_blank_email(result):
    sales = table(
        "sale_customer_id customer_email sale_total_price",
        (3, "É@a.example ", 1),
        (2, "é@a.example", 2),
        (2, "b@a.example", None),
        (1, "b@a.example", 4),
        (4, " ", 8),
        (5, "", None),
        (None, "b@a.example", 16),
    )
    assert result(networks.customer_identity_groups, flat_sales=sales) == [
        *((customer_id, 1, 3, 7.0) for customer_id in (1, 2, 3)),
        (4, 4, 1, 8.0),
        (5, 5, 1, 0.0),
    ]


def test_suppliers_are_linked_transitively_by_phone_and_email_but_not_name(result):
    suppliers = table(
        "supplier_id supplier_name supplier_phone supplier_email",
        (1, "Acme", "555-01", None),
        (2, "Bolt", "(555) 01", "X@a.example"),
        (3, None, "n/a", "x@a.example"),
        (4, "Acme", "n/a", None),
    )
    facts = table("supplier_id revenue", (1, 5), (3, 6), (3, None), (9, 100))
    assert result(
        networks.supplier_identity_groups, dim_supplier=suppliers, fact_sales=facts
    ) == [
        *((supplier_id, 1, "Acme", 3, 11.0) for supplier_id in (1, 2, 3)),
        (4, 4, "Acme", 1, 0.0),
    ]


def test_frequent_itemsets_require_five_baskets_and_sort_ids_numerically(result):
    tables = make_basket_tables(*[[10, 2, 3, 7]] * 4, [10, 2, 3, 3], [2, 3])
    assert result(networks.frequent_product_sets, **tables) == [
        ("2,10", 2, 5),
        ("2,3", 2, 6),
        ("2,3,10", 3, 5),
        ("3,10", 2, 5),
    ]


def test_lift_includes_single_product_baskets(result):
    tables = make_basket_tables([1, 2], [1, 2, 2], [1, 3], [1], *[[4]] * 4)
    actual = result(networks.products_bought_together, **tables)
    assert actual == [(1, 1, 2, 2, 0.5, 2.0), (2, 1, 1, 2, 1.0, 2.0)]


def test_near_duplicate_store_names_require_same_city_and_at_most_one_edit(result):
    lima_stores = [
        (1, "Paws", "Lima"),
        (2, " paws", "Lima"),
        (3, "Pawz", "Lima"),
        (4, "Pwas", "Lima"),
    ]
    rows = [
        (*store, "Peru")
        for store in [*lima_stores, (5, "Paws", "Cusco"), (6, "Paws", None)]
    ]
    stores = table("store_id store_name store_city store_country", *rows)
    assert result(networks.store_name_near_duplicates, dim_store=stores) == [
        (1, 2, "Paws", " paws", 0),
        (1, 3, "Paws", "Pawz", 1),
        (2, 3, " paws", "Pawz", 1),
    ]


def test_supply_network_pagerank_runs_exactly_20_iterations(result):
    # Each iteration updates the hub's score s to 0.05 + 0.85 * (1 - s), which converges to 18/37.
    hub_score = 18 / 37 + (1 / 3 - 18 / 37) * 0.85**20
    facts = table("supplier_id store_id", (1, 1), (1, 1), (1, 2), (None, 3), (2, None))
    assert result(networks.supply_network_rank, fact_sales=facts) == [
        ("store", 1, 1, pytest.approx((1 - hub_score) / 2)),
        ("store", 2, 1, pytest.approx((1 - hub_score) / 2)),
        ("supplier", 1, 2, pytest.approx(hub_score)),
    ]
