"""Tests for lake table recovery after interrupted writes, and for data checks on stored tables."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tests.support import create_df, collect_sorted_rows, settings, stopped_at
from tillroll.errors import DataCheckError
from tillroll.operators.tables import (
    ForeignKey,
    compute_table_checksum,
    find_key_violations,
    validate_keys,
    row_counts,
)
from tillroll.plans.incremental.daily import compact_table, table_compaction
from tillroll.session import clone_session
from tillroll.sources.keyed_table import KeyedTable
from tillroll.sources.lake import Lake
from tillroll.workspace import (
    materialise,
    run_concurrently,
    get_checkpoint_dir,
    temporary_steps,
)


@pytest.fixture
def numbers(spark):
    return lambda *values: create_df(
        spark, "number bigint", [(value,) for value in values]
    )


def read_lake_rows(lake: Lake, table_name: str) -> list:
    """Read a table's sorted values through a new Lake instance, as a later run would."""
    return [
        value
        for value, in collect_sorted_rows(
            Lake(lake.spark, lake.folder).read(table_name)
        )
    ]


def test_named_batch_append_is_idempotent(lake, numbers):
    lake.replace("table", numbers(1))
    lake.append("table", numbers(2), "monday")
    assert collect_sorted_rows(lake.append("table", numbers(3), "monday")) == [(2,)]
    lake.append("table", numbers(4))
    assert read_lake_rows(lake, "table") == [1, 2, 4]
    lake.replace("table", numbers(5))
    assert read_lake_rows(lake, "table") == [5]


def test_interrupted_append_is_not_visible_and_can_be_retried(lake, numbers):
    lake.append("table", numbers(1), 1)
    with stopped_at("table"):
        lake.append("table", numbers(2), 2)
    assert read_lake_rows(lake, "table") == [1]
    lake.append("table", numbers(2), 2)
    assert read_lake_rows(lake, "table") == [1, 2]


def test_interrupted_swap_preserves_previous_table(lake, numbers):
    previous_df = lake.replace("table", numbers(1))
    with stopped_at("table"):
        lake.swap("table", numbers(2))
    assert read_lake_rows(lake, "table") == [1]
    lake.swap("table", previous_df.union(numbers(3)))
    assert read_lake_rows(lake, "table") == [1, 3]


def test_only_committed_tables_are_listed(lake, numbers):
    lake.replace("whole", numbers(1))
    with stopped_at("broken"):
        lake.replace("broken", numbers(1))
    assert lake.tables() == ["whole"]


def test_batch_name_with_path_traversal_is_rejected(lake, numbers):
    with pytest.raises(ValueError, match="batch name"):
        lake.append("table", numbers(1), "x/../../other")


def test_keyed_table_keeps_latest_row_per_key_after_compaction(spark, lake):
    table = KeyedTable(lake, "stock", ["key"])
    schema = "key string, units int"
    table.upsert(create_df(spark, schema, [("a", 1), ("b", 1), (None, 1)]), "z")
    table.upsert(create_df(spark, schema, [("a", None), (None, 2)]), "y")
    table.compact()
    table.upsert(create_df(spark, schema, [("b", 3)]), "x")
    assert collect_sorted_rows(table.read()) == [(None, 2), ("a", None), ("b", 3)]


def test_intermediate_results_are_written_to_checkpoint_dir(spark, numbers):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        path.startswith(checkpoint_uri) for path in materialise(numbers(1)).inputFiles()
    )


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_run_concurrently_propagates_step_failure(spark):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, {"sound": lambda: 1, "broken": lambda: 1 / 0})


def test_row_counts_include_empty_tables(numbers):
    counts_df = row_counts({"none": numbers(), "nulls": numbers(None, None)})
    assert collect_sorted_rows(counts_df) == [("none", 0), ("nulls", 2)]


def test_checksum_ignores_row_order_but_not_duplicates_or_null_position(spark):
    def checksum(*rows):
        return compute_table_checksum(create_df(spark, "a int, b int", rows))

    assert checksum((1, None), (2, 3)) == checksum((2, 3), (1, None))
    assert checksum((1, None)) != checksum((None, 1))
    assert checksum((1, 1), (1, 1), (2, 2)) != checksum((1, 1), (2, 2), (2, 2))


def test_detects_duplicate_null_and_orphaned_keys(numbers):
    tables = {"parent": numbers(1, 2, 2, None), "child": numbers(1, 1, 7, 8, None)}
    constraints = (
        {"parent": ["number"]},
        [ForeignKey("child", "number", "parent", "number")],
    )
    assert collect_sorted_rows(find_key_violations(tables, *constraints)) == [
        ("foreign key to parent(number)", 2),
        ("primary key of parent(number)", 2),
    ]
    with pytest.raises(DataCheckError):
        validate_keys(tables, *constraints)
    validate_keys({"parent": numbers(1, 2), "child": numbers(1, 1, None)}, *constraints)


def test_partially_replaced_table_is_unreadable_until_rewritten(lake, numbers):
    lake.replace("table", numbers(1))
    with stopped_at("table"):
        lake.replace("table", numbers(2))
    with pytest.raises(DataCheckError, match="half written"):
        read_lake_rows(lake, "table")
    lake.replace("table", numbers(3))
    assert read_lake_rows(lake, "table") == [3]


def test_temporary_steps_deletes_its_intermediate_results_on_exit(spark, numbers):
    persistent_df = materialise(numbers(1))
    with temporary_steps():
        temporary_df = run_concurrently(
            spark, {"step": lambda: materialise(numbers(2))}
        )["step"]
    files_exist = [
        Path(urlparse(df.inputFiles()[0]).path).exists()
        for df in (persistent_df, temporary_df)
    ]
    assert files_exist == [True, False]


def test_interrupted_compaction_preserves_rows_and_batch_names(spark, lake, numbers):
    for day in range(1, 5):
        lake.append("table", numbers(day, day), f"day-{day}")
    with stopped_at("table", finished=True):
        compact_table(lake, "table")
    assert read_lake_rows(lake, "table") == [1, 1, 2, 2, 3, 3, 4, 4]

    report = compact_table(lake, "table").first()
    assert report.files_before >= 4 and report.files_after == 1
    assert not any(Path(folder).exists() for folder in report.replaced)
    lake.append("table", numbers(9), "day-1")
    lake.append("table", numbers(5), "day-5")
    report = table_compaction(spark, lake.folder, "table").first()
    assert all(Path(folder).exists() for folder in report.replaced)
    lake.append("table", numbers(9), "day-2")
    assert read_lake_rows(lake, "table") == [1, 1, 2, 2, 3, 3, 4, 4, 5]


def test_compaction_skips_large_files(spark, lake, numbers):
    large_files = lake.append(
        "table", spark.range(9_000, numPartitions=1).toDF("number")
    ).inputFiles()
    for _ in range(3):
        lake.append("table", numbers(-1))
    assert compact_table(lake, "table", target_bytes=20_000).first().files_after == 2
    assert set(large_files) < set(lake.read("table").inputFiles())
    assert read_lake_rows(lake, "table") == [-1, -1, -1, *range(9_000)]


@pytest.mark.parametrize("split", ["4k", "128m"])
def test_compaction_fills_files_to_target_size_without_shuffle(
    spark, lake, monkeypatch, split
):
    for batch_index, num_files in enumerate([4, 4, 10, 25]):
        ids_df = spark.range(
            10_000 * batch_index, 10_000 * (batch_index + 1), numPartitions=num_files
        )
        lake.append("table", ids_df.selectExpr("xxhash64(id) AS number"))
    rows_before = read_lake_rows(lake, "table")
    original_write = lake._write
    plans = []
    target_bytes = 100_000

    def capture_plan_and_write(table_name, df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_write(table_name, df, *args)

    monkeypatch.setattr(lake, "_write", capture_plan_and_write)
    scan_conf = {
        "spark.sql.files.maxPartitionBytes": split,
        "spark.sql.files.maxPartitionNum": "2",
    }
    with settings(spark, scan_conf):
        lake.compact("table", target_bytes)
    assert len(plans) == 1 and "Exchange" not in plans[0]
    compacted_files = (
        Path(urlparse(file).path) for file in lake.read("table").inputFiles()
    )
    _, *full_file_sizes = sorted(file.stat().st_size for file in compacted_files)
    assert len(full_file_sizes) == 3 and all(
        target_bytes / 2 < size <= target_bytes for size in full_file_sizes
    )
    assert read_lake_rows(lake, "table") == rows_before


def test_cloned_session_inherits_config_and_isolates_overrides(spark):
    split_key = "spark.sql.files.maxPartitionBytes"
    codec_key = "spark.sql.parquet.compression.codec"
    with settings(spark, {split_key: "1m", codec_key: "gzip"}):
        cloned_session = clone_session(spark, {split_key: "2m"})
        assert (
            cloned_session.conf.get(split_key),
            cloned_session.conf.get(codec_key),
        ) == ("2m", "gzip")
        assert (
            spark.conf.get(split_key)
            == spark.getActiveSession().conf.get(split_key)
            == "1m"
        )
