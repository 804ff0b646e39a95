"""Tests for what the warehouse and star schema builds persist in addition to their results."""

import logging
from decimal import Decimal
from pathlib import Path

import pytest

from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    stopped_at,
    write_tables,
)
from tillroll.errors import DataCheckError
from tillroll.plans import exchange, quality, reports, star, warehouse
from tillroll.plans.star import sql as star_sql
from tillroll.plans.warehouse import sql as warehouse_sql


def test_strict_casting_fails_before_writing(spark, tmp_path, lake):
    source_dir = write_tables(
        tmp_path / "in", staged_sales=[{"id": "1"}, {"sale_quantity": "n/a"}]
    )
    with pytest.raises(DataCheckError, match="row 2: 'n/a' in sale_quantity"):
        warehouse.typed_sales(spark, source_dir, lake.folder, strict=True)
    assert not lake.has("typed_sales")


def test_invalid_rows_are_quarantined_and_counted(spark, tmp_path, lake):
    rows = [
        {"id": "1", "store_state": "x" * 10},
        {"id": "2", "store_state": "x" * 11, "sale_date": "2/30/2024"},
        {"id": "3", "sale_date": "", "customer_age": "9" * 10, "product_price": "1,5"},
    ]
    warehouse.typed_rejects(
        spark, write_tables(tmp_path / "in", staged_sales=rows), lake.folder
    )
    assert collect_sorted_rows(
        lake.read("quarantined_sales").select("row_id", "id")
    ) == [(2, "2"), (3, "3")]
    assert collect_sorted_rows(lake.read("reject_counts")) == [
        ("customer_age", "out_of_range", 1),
        ("product_price", "bad_number", 1),
        ("sale_date", "bad_date", 2),
        ("store_state", "too_long", 1),
    ]


def test_warehouse_reload_recovers_after_failure(spark, rough_tables, lake):
    with stopped_at("sale"):
        warehouse.warehouse_reload(spark, rough_tables, lake.folder)
    warehouse.warehouse_reload(spark, rough_tables, lake.folder)
    reference_queries = {
        "customer": warehouse_sql.CUSTOMERS,
        "seller": warehouse_sql.SELLERS,
        "product": warehouse_sql.PRODUCTS,
        "store": warehouse_sql.STORES,
        "supplier": warehouse_sql.SUPPLIERS,
        "sale": warehouse_sql.SALES,
        "seller_store": f"SELECT seller_id, store_id FROM ({warehouse_sql.SELLER_STORES})",
        "supplier_store": f"SELECT supplier_id, store_id FROM ({warehouse_sql.SUPPLIER_STORES})",
        "unreadable_values": f"FROM ({warehouse_sql.REJECTED_VALUES}) WHERE reason <> 'too_long'",
    }
    for table, query in reference_queries.items():
        assert_same_rows(lake.read(table), run_sql(rough_tables, query))


def test_star_build_writes_dimensions_and_logs_row_counts(
    spark, rough_tables, lake, caplog
):
    with caplog.at_level(logging.INFO, "tillroll"):
        facts_df = star.star_build(spark, rough_tables, lake.folder)
    assert f"'fact_sales': {facts_df.count()}" in caplog.text
    reference_queries = {
        "dim_customer": star_sql.CUSTOMER_DIMENSION,
        "dim_product": star_sql.PRODUCT_DIMENSION,
        "dim_store": star_sql.STORE_DIMENSION,
        "dim_supplier": star_sql.SUPPLIER_DIMENSION,
        "dim_date": star_sql.DATE_DIMENSION,
    }
    for table, query in reference_queries.items():
        assert_same_rows(lake.read(table), run_sql(rough_tables, query))


def test_only_one_fact_per_sale_build_avoids_revenue_fan_out(spark, tmp_path, lake):
    sale = {"sale_product_id": 1, "product_category": "Food", "supplier_name": "Acme"}
    sales = [
        {
            **sale,
            "supplier_city": "Oslo",
            "product_reviews": 1,
            "sale_total_price": Decimal(10),
        },
        {
            **sale,
            "supplier_city": "Rome",
            "product_reviews": 2,
            "sale_total_price": Decimal(1),
        },
    ]
    source_dir = write_tables(tmp_path / "in", flat_sales=sales)

    def get_total_revenue() -> float:
        return (
            reports.report_revenue_by_category(spark, lake.folder).first().total_revenue
        )

    star.star_build(spark, source_dir, lake.folder)
    assert get_total_revenue() == 11 * 2 * 2
    star.star_build_one_fact_per_sale(spark, source_dir, lake.folder)
    assert get_total_revenue() == 11
    assert quality.star_primary_key_check(spark, lake.folder).isEmpty()


def test_unparseable_dates_are_counted(spark, tmp_path, caplog):
    dates = ["3/5/2024", "03/05/2024", None, "soon", "soon", "2/30/2024"]
    source_dir = write_tables(
        tmp_path, flat_sales=[{"sale_date": text} for text in dates]
    )
    with caplog.at_level(logging.INFO, "tillroll"):
        assert star.star_dim_date(spark, source_dir).count() == 1
    assert "3 rows have an unreadable date" in caplog.text


def test_wide_export_partitions_by_month_with_default_for_null_dates(
    spark, tmp_path, lake
):
    dates = [{"date_id": 1, "year": 2023, "month": 12}]
    source_dir = write_tables(
        tmp_path / "in", dim_date=dates, fact_sales=[{"date_id": 1}, {}]
    )
    exchange.star_wide_export(spark, source_dir, lake.folder)
    export_dir = Path(lake.path("wide_sales"))
    assert sorted(
        str(path.relative_to(export_dir)) for path in export_dir.glob("year=*/month=*")
    ) == [
        "year=2023/month=12",
        "year=__HIVE_DEFAULT_PARTITION__/month=__HIVE_DEFAULT_PARTITION__",
    ]
