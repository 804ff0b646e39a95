"""Tests for streaming jobs with interruptions, restarts and late-arriving data."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import unhex

from tests.support import (
    append_parquet_file,
    write_landing_files,
    to_arrow_table,
    assert_same_rows,
    counted_work,
    build_sales_csv,
    collect_sorted_rows,
    run_sql,
    settings,
    stopped_at,
    write_tables,
)
from tillroll import streaming
from tillroll.errors import DataCheckError
from tillroll.plans import ingest
from tillroll.schema import SALE_COLUMNS
from tillroll.streaming import runner, sql


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.mark.parametrize(
    "job, table, finished, expected",
    [
        (
            streaming.stream_monthly_trends,
            "live_monthly_trends",
            True,
            sql.MONTHLY_TRENDS,
        ),
        (
            streaming.stream_customer_totals,
            "live_customers",
            False,
            sql.CUSTOMER_TOTALS,
        ),
        (streaming.stream_load_monitor, "feed_health", True, sql.FEED_HEALTH),
        (streaming.stream_top_products, "live_top_products", False, sql.TOP_PRODUCTS),
        (streaming.stream_csv_ingest, "staged_sales", True, sql.INGESTED_FILES),
        (streaming.stream_fact_lookup, "parked_sales", True, sql.ENRICHED_SALES),
    ],
    ids=["months", "customers", "windows", "top list", "files", "facts"],
)
def test_restart_after_interrupted_second_batch_causes_no_loss_or_duplicates(
    spark, rough_tables, lake, job, table, finished, expected
):
    with stopped_at(table, write=2, finished=finished):
        job(spark, rough_tables, lake.folder)
    assert_same_rows(
        job(spark, rough_tables, lake.folder), run_sql(rough_tables, expected)
    )


def test_deduplication_emits_each_sale_intact_exactly_once_after_restart(
    spark, rough_tables, lake
):
    with stopped_at("distinct_sales", write=2, finished=True):
        streaming.stream_drop_resent_sales(spark, rough_tables, lake.folder)
    streaming.stream_drop_resent_sales(spark, rough_tables, lake.folder)
    actual_df = lake.read("distinct_sales")
    expected = run_sql(
        rough_tables, f"SELECT DISTINCT {', '.join(SALE_COLUMNS)} FROM flat_sales"
    )
    assert_same_rows(actual_df.select(*SALE_COLUMNS), expected)
    assert set(collect_sorted_rows(actual_df)) <= set(
        collect_sorted_rows(run_sql(rough_tables, "FROM flat_sales"))
    )


def test_drops_duplicates_years_later_but_keeps_near_duplicates(spark, tmp_path, lake):
    sale = {"id": 1, "store_name": "a"}
    source = append_parquet_file(tmp_path, "flat_sales", [sale])
    streaming.stream_drop_resent_sales(spark, source, lake.folder)
    later_sales = [sale, {**sale, "store_city": ""}, {"id": 1, "store_city": "a"}]
    load_metadata = (
        {"row_id": row_id, "loaded_at": datetime(2030, 1, 1)} for row_id in (2, 3, 4)
    )
    append_parquet_file(
        tmp_path,
        "flat_sales",
        [row | meta for row, meta in zip(later_sales, load_metadata)],
    )
    deduplicated_df = streaming.stream_drop_resent_sales(spark, source, lake.folder)
    assert collect_sorted_rows(deduplicated_df.select("row_id")) == [(1,), (3,), (4,)]


def test_deduplication_shuffles_fewer_bytes_than_two_full_row_shuffles(
    spark, sample_tables, lake
):
    sales_df = lake.replace(
        "flat_sales", spark.read.parquet(f"{sample_tables}/flat_sales.parquet")
    )
    with counted_work(spark) as baseline_stages:
        lake.replace("shuffled", sales_df.repartition("row_id"))
    with counted_work(spark) as dedup_stages:
        streaming.stream_drop_resent_sales(spark, lake.folder, lake.folder)
    baseline_bytes, dedup_bytes = (
        sum(stage.bytes_shuffled for stage in run)
        for run in (baseline_stages, dedup_stages)
    )
    assert 0 < dedup_bytes < 1.7 * baseline_bytes


def test_deduplication_preserves_string_bytes_nulls_and_repeated_row_ids(spark, lake):
    # Synthetic data; the last two values are intentionally invalid UTF-8.
    texts = [b"", b" ", b"null", b'["a",null]', b"\\u0041\0\r\n", "\ufeffé🐕".encode()]
    texts += [b"x" * 70_000, b"a\xff", b"b\xc3"]
    rows = [{"row_id": 1, "store_name": text.hex()} for text in texts] + [{"row_id": 1}]
    encoded_df = spark.createDataFrame(to_arrow_table("flat_sales", rows * 2)).coalesce(
        1
    )
    sales_df = encoded_df.withColumn("store_name", unhex("store_name").cast("string"))
    hex_columns = {"store_name": F.hex("store_name")}
    expected_df = (
        lake.replace("flat_sales", sales_df).withColumns(hex_columns).distinct()
    )
    streaming.stream_drop_resent_sales(spark, lake.folder, lake.folder)
    assert_same_rows(lake.read("distinct_sales").withColumns(hex_columns), expected_df)


def test_deduplication_returns_no_rows_for_empty_source(spark, empty_tables, lake):
    assert streaming.stream_drop_resent_sales(
        spark, empty_tables, lake.folder
    ).isEmpty()


def test_late_arriving_row_updates_totals_but_not_customer_attributes(
    spark, tmp_path, lake, monkeypatch
):
    monkeypatch.setattr(runner, "UPSERTS_PER_COMPACTION", 2)
    for month, country in ((3, "Peru"), (1, "Chad"), (2, None)):
        sale = {
            "loaded_at": datetime(2024, month, 2),
            "sale_customer_id": 7,
            "customer_country": country,
            "sale_date": f"{month}/1/2024",
            "sale_total_price": Decimal("0.10"),
        }
        source = append_parquet_file(tmp_path, "flat_sales", [sale])
        totals_df = streaming.stream_customer_totals(spark, source, lake.folder)
    assert collect_sorted_rows(totals_df) == [
        (7, None, "Peru", 3, 0.3, date(2024, 1, 1), date(2024, 3, 1))
    ]
    assert lake.batches("live_customers") == ["2"]


def test_return_can_remove_product_from_top_products(spark, tmp_path, lake):
    sales = [{"sale_product_id": n, "sale_quantity": n} for n in range(1, 12)]
    for batch, expected_ids in (
        (sales, range(11, 1, -1)),
        ([{"sale_product_id": 11, "sale_quantity": -11}], range(10, 0, -1)),
    ):
        source = append_parquet_file(tmp_path, "flat_sales", batch)
        top_df = streaming.stream_top_products(spark, source, lake.folder)
        assert collect_sorted_rows(top_df.select("position", "product_id")) == list(
            enumerate(expected_ids, start=1)
        )


def test_fact_lookup_emits_one_fact_or_parks_unmatched_sale_intact(
    spark, tmp_path, lake
):
    tables = write_tables(
        tmp_path / "tables",
        dim_store=[
            {"store_id": store_id, "store_name": "Listed twice"} for store_id in (8, 3)
        ],
        dim_supplier=[{"supplier_id": 5}],
        flat_sales=[
            {"store_name": "Listed twice"},
            {"store_name": "New", "product_color": "red"},
        ],
    )
    actual_df = streaming.stream_fact_lookup(spark, tables, lake.folder, batches=1)
    assert collect_sorted_rows(
        actual_df.select("row_id", "store_id", "supplier_id", "parked")
    ) == [
        (1, 3, 5, False),
        (2, None, 5, True),
    ]
    assert lake.read("parked_sales").first().product_color == "red"


def test_csv_ingest_rerun_loads_only_new_files(spark, drop, lake):
    # Synthetic exports; the last record is intentionally truncated.
    text = build_sales_csv({"sale_total_price": "2.50"}) + '9,"cut off'
    streaming.stream_csv_ingest(
        spark, write_landing_files(drop, 400, {"a.csv": text}), lake.folder
    )
    late_source = write_landing_files(
        drop, 1, {"_b.csv": text, "c.txt": text, "d.csv": text}
    )
    ingested_df = streaming.stream_csv_ingest(spark, late_source, lake.folder)
    assert collect_sorted_rows(ingested_df) == [
        ("_b.csv", 1, 1, 2.5),
        ("a.csv", 1, 1, 2.5),
        ("d.csv", 1, 1, 2.5),
    ]
    assert (
        collect_sorted_rows(lake.read("quarantined_records").select("record"))
        == [('9,"cut off',)] * 3
    )


def make_dated_sales(*row_ids: int) -> list[dict]:
    return [
        {"row_id": row_id, "id": row_id, "sale_date": "1/2/2024"} for row_id in row_ids
    ]


def count_streamed_sales(spark, source: str, lake) -> int:
    return (
        streaming.stream_monthly_trends(spark, source, lake.folder, 1)
        .first()
        .sales_count
    )


def test_stream_reads_only_committed_writes_of_current_version(spark, lake):
    first_df, second_df = (
        spark.createDataFrame(to_arrow_table("flat_sales", make_dated_sales(n)))
        for n in (1, 2)
    )
    for _ in range(2):
        lake.swap("flat_sales", first_df)
    with stopped_at("flat_sales"):
        lake.append("flat_sales", second_df, "more")
    assert count_streamed_sales(spark, lake.folder, lake) == 1
    lake.append("flat_sales", second_df, "more")
    assert count_streamed_sales(spark, lake.folder, lake) == 2
    lake.swap("flat_sales", first_df)
    with pytest.raises(DataCheckError, match="rewritten"):
        count_streamed_sales(spark, lake.folder, lake)


def test_single_file_table_can_grow_but_not_shrink(spark, tmp_path, lake):
    for row_ids in ([1], [1, 2, 3]):
        tables = write_tables(
            tmp_path / "tables", flat_sales=make_dated_sales(*row_ids)
        )
        assert count_streamed_sales(spark, tables, lake) == len(row_ids)
    with pytest.raises(DataCheckError, match="lost rows"):
        count_streamed_sales(
            spark,
            write_tables(tmp_path / "tables", flat_sales=make_dated_sales(2)),
            lake,
        )


def test_stream_and_resumable_load_share_staging_table(spark, drop, lake):
    jobs = (
        streaming.stream_csv_ingest,
        ingest.csv_load_resume,
        streaming.stream_csv_ingest,
    )
    for day, job in enumerate(jobs, start=1):
        job(
            spark,
            write_landing_files(
                drop, day, {f"{day}.csv": build_sales_csv({"id": day})}
            ),
            lake.folder,
            1,
        )
    assert collect_sorted_rows(lake.read("staged_sales").select("id")) == [
        ("1",),
        ("2",),
        ("3",),
    ]
