"""Tests for how each target type stores a report and accounts for dropped rows."""

import json

import pytest
from pyspark.sql.functions import desc

from tests.support import (
    assert_same_rows,
    build_sales_csv,
    create_df,
    collect_sorted_rows,
    run_sql,
    settings,
    stopped_at,
    write_files,
)
from tillroll.errors import DataCheckError
from tillroll.functions.ordering import sort_key
from tillroll.operators.tables import union_by_name
from tillroll.plans import publishing
from tillroll.plans.publishing.sql import TRENDS_PER_TARGET
from tillroll.plans.reports.sql import STORES_BY_LOCATION
from tillroll.sinks import (
    TARGETS,
    DocumentTarget,
    Edition,
    GraphTarget,
    KeyValueTarget,
    Layout,
    RelationalTarget,
    WideColumnTarget,
)
from tillroll.sinks.target import REPORT_ORDER

STORE_LOCATION_LAYOUT = Layout(
    "places", "store_country string, store_city string, sales int", "StoreLocation", 2
)
ORDERED_REPORT_ROWS = [
    ("Peru", 'Li"ma\n', 9),
    (None, "Oslo", 8),
    ("Peru", 'Li"ma\n', 7),
    ("Peru", "Cusco", 3),
    ("Chad", None, None),
]


@pytest.fixture(params=[100, 1], ids=["short report", "long report"])
def places(spark, request, monkeypatch) -> Edition:
    monkeypatch.setattr("tillroll.sinks.target.SHORT_REPORT_ROWS", request.param)
    report_df = create_df(
        spark, STORE_LOCATION_LAYOUT.schema, ORDERED_REPORT_ROWS[::-1]
    ).repartition(3)
    return Edition.of(
        STORE_LOCATION_LAYOUT, report_df.withColumn(REPORT_ORDER, sort_key("-sales"))
    )


def publish_to_target(target_cls, lake, report, **options):
    target = target_cls.under(lake, **options)
    target.publish([report])
    return target


def test_wide_column_target_keeps_last_row_per_key(lake, places):
    target = WideColumnTarget.under(lake)
    assert collect_sorted_rows(target.publish([places])) == [
        ("wide_column", "places", 2, 2, 1)
    ]
    assert collect_sorted_rows(target.read(STORE_LOCATION_LAYOUT)) == [
        ("Peru", "Cusco", 3),
        ("Peru", 'Li"ma\n', 7),
    ]
    rejected_rows = [
        json.loads(row.report_row) for row in target.notes.read("set_aside").collect()
    ]
    assert {row["store_city"] for row in rejected_rows} == {"Oslo", None}
    assert target.notes.read("definitions").first().statement == (
        "CREATE TABLE report_places (store_country text, store_city text, sales int, "
        "PRIMARY KEY (store_country, store_city))"
    )


def test_graph_target_merges_nodes_on_first_column_and_shortens_property_names(
    lake, places
):
    target = GraphTarget.under(lake)
    assert collect_sorted_rows(target.publish([places])) == [
        ("graph", "places", 2, 1, 2)
    ]
    nodes_df = target.store.read("StoreLocation")
    assert nodes_df.dtypes[3:] == [
        ("country", "string"),
        ("city", "string"),
        ("sales", "int"),
    ]
    assert collect_sorted_rows(nodes_df) == [
        ("StoreLocation", "country", "Chad", "Chad", None, None),
        ("StoreLocation", "country", "Peru", "Peru", "Cusco", 3),
    ]


def test_graph_target_with_composite_keys_creates_one_node_per_city(lake, places):
    target = publish_to_target(GraphTarget, lake, places, whole_keys=True)
    assert collect_sorted_rows(target.read(STORE_LOCATION_LAYOUT)) == [
        ("Peru", "Cusco", 3),
        ("Peru", 'Li"ma\n', 7),
    ]
    keys_df = target.store.read("StoreLocation").select("node_key")
    assert [json.loads(key) for key, in collect_sorted_rows(keys_df)] == [
        ["Peru", "Cusco"],
        ["Peru", 'Li"ma\n'],
    ]


def test_document_target_writes_explicit_nulls(lake, places):
    stored_df = (
        publish_to_target(DocumentTarget, lake, places)
        .read(STORE_LOCATION_LAYOUT)
        .orderBy(desc("sales"))
    )
    documents = [json.loads(row.document) for row in stored_df.collect()]
    assert documents == [
        dict(zip(STORE_LOCATION_LAYOUT.columns, row)) for row in ORDERED_REPORT_ROWS
    ]


def test_key_value_target_stores_ordered_report_as_single_value(lake, places):
    target = publish_to_target(KeyValueTarget, lake, places)
    numbered_rows = enumerate(ORDERED_REPORT_ROWS, start=1)
    assert collect_sorted_rows(target.read(STORE_LOCATION_LAYOUT)) == [
        ("report:places", n, *row) for n, row in numbered_rows
    ]
    assert target.store.read("entries").count() == 1
    assert collect_sorted_rows(target.keys()) == [("report:places",)]


@pytest.mark.parametrize("kind", TARGETS)
def test_empty_report_overwrites_existing_data(lake, places, kind):
    target = publish_to_target(TARGETS[kind], lake, places)
    empty_report = Edition.of(STORE_LOCATION_LAYOUT, places.rows.filter("sales > 9"))
    assert collect_sorted_rows(target.publish([empty_report])) == [
        (kind, "places", 0, 0, 0)
    ]
    if kind == "key_value":
        assert target.store.read("entries").first().value == "[]"


def test_session_config_overrides_target_format_and_path(spark, lake, places, tmp_path):
    orc_conf = {
        "spark.tillroll.relational.format": "orc",
        "spark.tillroll.relational.path": f"{tmp_path}/orc/{{table}}",
    }
    with settings(spark, orc_conf):
        publish_to_target(RelationalTarget, lake, places)
    assert spark.read.orc(f"{tmp_path}/orc/report_places").count() == len(
        ORDERED_REPORT_ROWS
    )


def test_documents_from_dirty_star_schema_match_report(spark, rough_tables, lake):
    stored_df = publishing.publish_documents(spark, rough_tables, lake.folder)
    assert_same_rows(
        stored_df.drop("document"), run_sql(rough_tables, STORES_BY_LOCATION)
    )
    audit_counts = dict(
        lake.read("documents_audit").select("report", "stored_rows").collect()
    )
    assert (
        len(audit_counts) == 14
        and audit_counts["stores_by_location"] == stored_df.count()
    )


def test_full_refresh_stops_at_failed_stage_and_can_be_retried(
    spark, tiny_tables, lake
):
    with stopped_at("fact_sales"):
        publishing.full_refresh(spark, tiny_tables, lake.folder, ["relational"])
    assert not lake.has("publishing_audit")
    assert RelationalTarget.under(lake).store.tables() == []
    assert_same_rows(
        publishing.full_refresh(spark, tiny_tables, lake.folder, ["relational"]),
        run_sql(tiny_tables, f"FROM ({TRENDS_PER_TARGET}) WHERE target = 'relational'"),
    )


def test_one_fact_per_sale_avoids_join_fanout_on_duplicate_supplier_names(spark, drop):
    sale = {
        "id": 1,
        "sale_date": "3/5/2024",
        "sale_total_price": 10,
        "supplier_name": "Acme",
    }
    text = build_sales_csv(
        *({**sale, "supplier_city": city} for city in ("Lima", "Oslo"))
    )
    trends_df = publishing.full_refresh(
        spark,
        write_files(drop, {"a.csv": text}),
        targets=["key_value"],
        one_fact_per_sale=True,
    )
    assert collect_sorted_rows(trends_df) == [("key_value", 2024, 3, 2, 20.0, None)]


def test_unknown_target_is_rejected_before_loading(spark, tiny_tables, lake):
    with pytest.raises(ValueError, match="spreadsheet"):
        publishing.full_refresh(
            spark, tiny_tables, lake.folder, ["graph", "spreadsheet"]
        )
    assert lake.tables() == []


def test_key_value_target_stores_large_report_as_single_value(spark, lake, as_if_large):
    layout = Layout("numbers", "id bigint", "Number")
    report_df = spark.range(100_001).withColumn(REPORT_ORDER, sort_key("-id"))
    target = publish_to_target(KeyValueTarget, lake, Edition.of(layout, report_df))
    (entry,) = target.store.read("entries").collect()
    assert [element["id"] for element in json.loads(entry.value)] == list(
        range(100_000, -1, -1)
    )


class FakeStore:
    """In-memory store that requires tables to be created first and writes each row ``copies`` times."""

    def __init__(self, spark, copies: int = 1):
        self.spark = spark
        self.copies = copies
        self.tables = {}

    def create(self, name: str, statement: str) -> None:
        assert statement.startswith(f"CREATE TABLE {name} ")
        self.tables[name] = None

    def replace(self, name, df):
        assert name in self.tables
        self.tables[name] = union_by_name([df] * self.copies)
        return self.tables[name]


def test_wide_column_target_writes_only_created_tables_to_store(spark, lake, places):
    store = FakeStore(spark)
    WideColumnTarget(store, lake, recreate=store.create).publish([places])
    assert list(store.tables) == ["report_places"]
    assert lake.tables() == ["definitions", "set_aside"]


def test_publish_fails_when_store_duplicates_rows(spark, lake, places):
    store = FakeStore(spark, copies=2)
    with pytest.raises(DataCheckError, match="rows in the wide_column target"):
        WideColumnTarget(store, lake, recreate=store.create).publish([places])
