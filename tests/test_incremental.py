"""Tests that incremental loads are idempotent and recover from mid-run failures."""

import os
from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support import (
    append_parquet_file,
    write_landing_files,
    assert_same_rows,
    counted_work,
    build_sales_csv,
    collect_sorted_rows,
    run_sql,
    stopped_at,
    write_tables,
)
from tillroll import streaming
from tillroll.errors import DataCheckError
from tillroll.plans import incremental, ingest, star, warehouse
from tillroll.plans.incremental import sql
from tillroll.plans.star.stored import Star
from tillroll.plans.warehouse import sql as warehouse_sql
from tillroll.sources.intake import Intake


@pytest.mark.parametrize(
    "job, flag",
    [
        (incremental.customer_insert_ignore, "inserted"),
        (incremental.store_dimension_extend, "is_new"),
    ],
)
def test_dimension_load_is_idempotent(spark, rough_tables, lake, job, flag):
    first_run_df, second_run_df = (
        job(spark, rough_tables, lake.folder) for _ in range(2)
    )
    assert not first_run_df.filter(flag).isEmpty()
    assert second_run_df.filter(flag).isEmpty()
    assert_same_rows(second_run_df.drop(flag), first_run_df.drop(flag))


def test_failed_upsert_preserves_existing_products(spark, tiny_tables, lake):
    with stopped_at("dim_product", write=2):
        incremental.product_upsert_latest(spark, tiny_tables, lake.folder)
    assert_same_rows(lake.read("dim_product"), run_sql(tiny_tables, "FROM dim_product"))

    merged_df = incremental.product_upsert_latest(spark, tiny_tables, lake.folder)
    assert_same_rows(merged_df, run_sql(tiny_tables, sql.PRODUCTS_AFTER_MERGE))
    rerun_df = incremental.product_upsert_latest(spark, tiny_tables, lake.folder)
    assert_same_rows(rerun_df.drop("action"), merged_df.drop("action"))


def test_star_load_appends_exactly_once_after_two_failures(spark, tiny_tables, lake):
    for table, finished in (("dim_store", True), ("fact_sales", False)):
        with stopped_at(table, write=2 if finished else 1, finished=finished):
            incremental.star_incremental_load(spark, tiny_tables, lake.folder)
    expected = run_sql(tiny_tables, sql.APPENDED_FACTS)
    counts_per_run = []
    for _ in range(2):
        appended_df = incremental.star_incremental_load(spark, tiny_tables, lake.folder)
        assert_same_rows(appended_df, expected)
        counts_per_run.append(Star(lake).row_counts())
    assert counts_per_run[0] == counts_per_run[1]
    assert (
        counts_per_run[0]["fact_sales"]
        == Star.at(spark, tiny_tables).facts.count() + expected.num_rows
    )


def test_refresh_writes_only_affected_months_without_historical_facts(
    spark, tmp_path, lake
):
    days = [
        {"date_id": n, "full_date": date(2024, n, 1), "year": 2024, "month": n}
        for n in (1, 2)
    ]
    facts = [
        {"transaction_id": n, "date_id": n, "revenue": Decimal(10)} for n in (1, 2)
    ]
    history_dir = write_tables(tmp_path / "history", dim_date=days, fact_sales=facts)
    incremental.monthly_trends_refresh(spark, history_dir, lake.folder)

    late_sale = {"id": 3, "sale_date": "1/31/2024", "sale_total_price": Decimal(20)}
    late_data_dir = write_tables(tmp_path / "late", flat_sales=[late_sale])
    for _ in range(2):
        report_df = incremental.monthly_trends_refresh(
            spark, late_data_dir, lake.folder
        )
        assert collect_sorted_rows(report_df) == [
            (2024, 1, 2, 30.0, 15.0, None, True),
            (2024, 2, 1, 10.0, 10.0, None, False),
        ]
    assert collect_sorted_rows(
        lake.read_batch("monthly_trends", "load-2").select("month")
    ) == [(1,)]


def test_retried_incremental_warehouse_load_matches_full_reload(
    spark, rough_tables, tmp_path, lake
):
    rows = run_sql(rough_tables, "FROM staged_sales ORDER BY row_id").to_pylist()
    initial_dir = write_tables(tmp_path / "earlier", staged_sales=rows[:170])
    incremental_dir = write_tables(tmp_path / "later", staged_sales=rows[170:])
    warehouse.warehouse_reload(spark, initial_dir, lake.folder)
    initial_stores = set(collect_sorted_rows(lake.read("store")))
    with stopped_at("sale", finished=True):
        incremental.warehouse_incremental_load(spark, incremental_dir, lake.folder)
    incremental.warehouse_incremental_load(spark, incremental_dir, lake.folder)

    store_df = lake.read("store")
    supplier_df = lake.read("supplier")
    assert initial_stores < set(collect_sorted_rows(store_df))
    supplier_store_df = (
        lake.read("supplier_store")
        .join(supplier_df, "supplier_id")
        .join(store_df, "store_id")
    )
    for stored_df, query in (
        (lake.read("customer"), warehouse_sql.CUSTOMERS),
        (lake.read("seller"), warehouse_sql.SELLERS),
        (lake.read("product"), warehouse_sql.PRODUCTS),
        (lake.read("sale"), warehouse_sql.SALES),
        (
            lake.read("seller_store").join(store_df, "store_id"),
            warehouse_sql.SELLER_STORES,
        ),
        (supplier_store_df, warehouse_sql.SUPPLIER_STORES),
    ):
        actual_df = stored_df.drop("store_id", "supplier_id")
        assert_same_rows(
            actual_df, run_sql(rough_tables, query).select(actual_df.columns)
        )


def make_sale(sale_id: int, **overrides) -> dict:
    return {
        "id": sale_id,
        "sale_date": "1/2/2024",
        "sale_total_price": Decimal(sale_id),
        **overrides,
    }


def test_incremental_loads_from_growing_raw_table_match_full_reload(spark, drop, lake):
    for day in (1, 2, 3):
        sales = [
            make_sale(n, sale_seller_id=day, store_name=f"s{day}", store_phone=5)
            for n in (1, 2)
        ]
        landing_dir = write_landing_files(
            drop, day, {f"{day}.csv": build_sales_csv(*sales)}
        )
        ingest.csv_load_resume(spark, landing_dir, lake.folder, runs=1)
        row_counts = collect_sorted_rows(
            incremental.warehouse_incremental_load(spark, lake.folder, lake.folder)
        )
    assert {("sale", 6), ("seller_store", 9)} < set(row_counts)
    assert row_counts == collect_sorted_rows(
        warehouse.warehouse_reload(spark, lake.folder)
    )


def test_star_load_and_report_process_appended_rows_exactly_once(spark, tmp_path, lake):
    star.star_build(
        spark,
        append_parquet_file(tmp_path / "lake", "flat_sales", [make_sale(1)]),
        lake.folder,
    )
    for sale_id in (2, 3):
        append_parquet_file(
            tmp_path / "lake", "flat_sales", [make_sale(sale_id, row_id=sale_id)]
        )
        report_df = incremental.monthly_trends_refresh(spark, lake.folder, lake.folder)
        appended_df = incremental.star_incremental_load(spark, lake.folder, lake.folder)
        assert collect_sorted_rows(appended_df.select("row_id")) == [(sale_id,)]
    assert collect_sorted_rows(report_df) == [(2024, 1, 3, 6.0, 2.0, None, True)]

    incremental.table_compaction(spark, lake.folder, "flat_sales")
    incremental.star_incremental_load(spark, lake.folder, lake.folder)
    assert collect_sorted_rows(lake.read("fact_sales").select("transaction_id")) == [
        (1,),
        (2,),
        (3,),
    ]


def test_rejects_reused_row_ids_with_different_content(spark, tmp_path, lake):
    original_dir, conflicting_dir = (
        write_tables(tmp_path / str(n), flat_sales=[make_sale(n)]) for n in (1, 2)
    )
    incremental.monthly_trends_refresh(spark, original_dir, lake.folder)
    with pytest.raises(DataCheckError, match="other content"):
        incremental.monthly_trends_refresh(spark, conflicting_dir, lake.folder)


def test_unmatched_streaming_sales_are_loaded_exactly_once_after_failure(
    spark, tmp_path, lake
):
    sales = [
        make_sale(1, store_name="New"),
        make_sale(2, store_name="New", supplier_name="Unknown"),
    ]
    source_dir = write_tables(
        tmp_path / "given", dim_supplier=[{"supplier_id": 5}], flat_sales=sales
    )
    streaming.stream_fact_lookup(spark, source_dir, lake.folder, batches=1)

    def reprocess_unmatched() -> list[tuple]:
        result_df = incremental.parked_sales_release(spark, source_dir, lake.folder)
        return collect_sorted_rows(
            result_df.select("row_id", "released", "store_id", "supplier_id", "date_id")
        )

    assert reprocess_unmatched() == [
        (1, False, None, 5, None),
        (2, False, None, None, None),
    ]
    incremental.store_dimension_extend(spark, source_dir, lake.folder)
    with stopped_at("fact_sales", finished=True):
        reprocess_unmatched()
    assert reprocess_unmatched() == [(1, True, 1, 5, 1), (2, False, 1, None, None)]
    assert collect_sorted_rows(lake.read("fact_sales").select("transaction_id")) == [
        (1,)
    ]


def test_daily_refresh_counts_late_sales_once_despite_failure_and_resent_files(
    spark, drop, lake
):
    initial_csv = build_sales_csv(make_sale(1), make_sale(1))
    with stopped_at("fact_sales", write=2, finished=True):
        incremental.daily_refresh(
            spark,
            write_landing_files(drop, 1, {"a.csv": initial_csv}),
            lake.folder,
            runs=1,
        )
    next_day_files = {
        "again.csv": initial_csv,
        "b.csv": build_sales_csv(make_sale(4), make_sale(7, sale_date="3/1/2024")),
    }
    for _ in range(2):
        report_df = incremental.daily_refresh(
            spark, write_landing_files(drop, 2, next_day_files), lake.folder, runs=1
        )
        assert collect_sorted_rows(report_df) == [
            (2024, 1, 3, 6.0, 2.0, None, 3),
            (2024, 3, 1, 7.0, 7.0, None, 1),
        ]
        assert sorted(lake.batches("fact_sales")) == ["load-1", "load-2"]


def test_daily_refresh_limits_scans_of_historical_data(spark, drop, lake):
    history = [make_sale(sale_id) for sale_id in range(3_000)]
    incremental.daily_refresh(
        spark,
        write_landing_files(drop, 1, {"a.csv": build_sales_csv(*history)}),
        lake.folder,
        1,
    )
    write_landing_files(drop, 2, {"b.csv": build_sales_csv(make_sale(1))})
    with counted_work(spark) as stage_metrics:
        (month_row,) = incremental.daily_refresh(spark, drop, lake.folder, 1).collect()
    assert month_row.sales_count == month_row.fact_rows == len(history) + 1
    # Expected scans: raw file list, two load logs, both revenue check inputs, monthly fact counts.
    assert 0 < sum(stage.rows_read for stage in stage_metrics) < 7 * len(history)


def test_edge_case_rows_are_ingested_once_regardless_of_file_mtime(tmp_path, lake):
    def append_and_ingest(
        mtime: int, *rows: tuple[int | None, int | None]
    ) -> list[tuple]:
        table_dir = tmp_path / "lake" / "flat_sales.parquet"
        ingested_rows = []
        existing_files = set(table_dir.glob("*"))
        sales = [
            {"row_id": row_id, "loaded_at": day and datetime(2024, 1, day)}
            for row_id, day in rows
        ]
        append_parquet_file(table_dir.parent, "flat_sales", sales)
        (new_file,) = set(table_dir.glob("*")) - existing_files
        os.utime(new_file, (mtime, mtime))
        Intake(lake, "taken").apply_new(
            lake.read("flat_sales"),
            lambda new_df, _: ingested_rows.extend(
                collect_sorted_rows(new_df.select("row_id"))
            ),
        )
        return ingested_rows

    assert append_and_ingest(100) == []
    assert append_and_ingest(200, (1, 5), (1, 5), (None, 5)) == [(None,), (1,), (1,)]
    assert append_and_ingest(200, (2, 6)) == [(2,)]
    assert append_and_ingest(50, (3, 1), (1, 5)) == [(3,)]
    assert append_and_ingest(300, (2, 6)) == []
    assert append_and_ingest(400, (4, None)) == []
    assert append_and_ingest(500, (5, 7), (6, None)) == [(5,)]
    assert append_and_ingest(600) == []
    assert lake.read("taken_inputs").count() == 5
