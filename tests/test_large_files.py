"""Tests that files too large for a single task load the same way as small files.

All input files are synthetic, and many are deliberately malformed.
"""

import random

import pytest

from tests.support import (
    write_landing_files,
    build_sales_csv,
    reference_parse_csv,
    collect_sorted_rows,
    settings,
    write_files,
)
from tillroll import streaming
from tillroll.plans import ingest
from tillroll.sources import drop_folder, large_files
from tillroll.sources.drop_folder import (
    parse_records,
    split_into_chunks,
    compute_fingerprints,
    read_drop_folder,
)


@pytest.fixture(autouse=True)
def small_limits(spark, monkeypatch):
    """Treat files over 20 bytes as large, and make Spark fail if it reads one whole."""
    monkeypatch.setattr(drop_folder, "MAX_WHOLE_FILE_BYTES", 20)
    monkeypatch.setattr(large_files, "LINES_PER_BLOCK", 2)
    limits = {
        "spark.sql.sources.binaryFile.maxLength": "20",
        "spark.sql.files.maxPartitionBytes": "500",
        "spark.sql.files.openCostInBytes": "0",
    }
    with settings(spark, limits):
        yield


def test_parsing_random_files_matches_reference_parser(spark, drop):
    rng = random.Random(2)
    tokens = ['"', '""', ',"', ",", "\n", "\n", "\r\n", "\r", "a", "é😀", "\ufeff"]
    file_contents = {
        f"{n}.csv": "".join(rng.choices(tokens, k=rng.randrange(400)))
        for n in range(24)
    }
    file_contents |= {
        "no records.csv": "\ufeff" + "\r\n" * 30,
        "late header.csv": "\n" * 30 + '"a\n\n\n\nb",c\n1,2',
        "never closed.csv": '\ufeffid\n"' + "x\n" * 600 + "y",
        "lone return.csv": "id\n" + "1\n" * 20 + "\r",
        "sales [1] {a}+100% é.csv": "id\n" + "1\n" * 20,
    }
    chunks_df = split_into_chunks(
        read_drop_folder(spark, write_files(drop, file_contents))
    )
    headers = dict(chunks_df.select("file_name", "header").collect())
    records = collect_sorted_rows(
        parse_records(chunks_df).select("source_file", "row_id.record", "fields")
    )
    for name, text in file_contents.items():
        header, *expected = reference_parse_csv(text) or [[]]
        assert headers[name] == header, name
        assert [row[1:] for row in records if row[0] == name] == list(
            enumerate(expected, 1)
        ), name


def test_one_malformed_record_rejects_entire_large_file(spark, drop, lake):
    valid_csv = "store_name,id\n" + "".join(f'"two\nlines",{i}\n' for i in range(100))
    folder = write_files(
        drop, {"a.csv": valid_csv, "b.csv": valid_csv + "1,2,3\n", "c.csv": "id\n7\n"}
    )
    loaded_df = ingest.csv_load_text(spark, folder, lake.folder)
    assert collect_sorted_rows(
        loaded_df.groupBy("file_name", "store_name").count()
    ) == [
        ("a.csv", "two\nlines", 100),
        ("c.csv", None, 1),
    ]
    rejected_df = lake.read("refused_files").select(
        "file_name", "reason", "record_count"
    )
    assert collect_sorted_rows(rejected_df) == [("b.csv", "wrong_field_count", 101)]


def test_duplicate_large_file_is_detected_regardless_of_split_size(spark, drop, lake):
    lines = [f"{i}\n" for i in range(300)]
    text = "".join(["id\n", *lines])
    ingest.csv_load_resume(
        spark, write_landing_files(drop, 1, {"a.csv": text}), lake.folder, runs=1
    )
    folder = write_landing_files(
        drop, 2, {"again.csv": text, "reversed.csv": "".join(["id\n", *lines[::-1]])}
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "77"}):
        ledger_df = ingest.csv_load_resume(spark, folder, lake.folder, runs=1)
    assert collect_sorted_rows(ledger_df) == [
        ("a.csv", "loaded", 300),
        ("again.csv", "duplicate", 0),
        ("reversed.csv", "loaded", 300),
    ]


def test_streaming_ingest_supports_large_files(spark, drop):
    sales = [{"sale_total_price": "1.50", "store_name": '"two\nlines"'}] * 10
    folder = write_files(
        drop, {"a.csv": build_sales_csv(*sales) + "short\n", "b.csv": "id\n1\n"}
    )
    ingested_df = streaming.stream_csv_ingest(spark, folder, batches=1)
    assert collect_sorted_rows(ingested_df) == [
        ("a.csv", 10, 1, 15.0),
        ("b.csv", 0, 1, 0.0),
    ]


def test_fingerprint_depends_only_on_bytes_for_small_and_large_files(
    spark, drop, monkeypatch
):
    text = "id\n" + "1\n" * 20
    variants = [
        text,
        text.replace("\n", "\r\n"),
        text[:-1],
        text + "\n" * 3,
        "\ufeff" + text,
    ]
    folder = write_files(
        drop, {f"{i}.csv": variant for i, variant in enumerate(variants)}
    )
    large_file_fingerprints = collect_sorted_rows(
        compute_fingerprints(read_drop_folder(spark, folder))
    )
    assert len({fingerprint for _, _, fingerprint in large_file_fingerprints}) == len(
        variants
    )
    monkeypatch.setattr(drop_folder, "MAX_WHOLE_FILE_BYTES", 1_000)
    with settings(spark, {"spark.sql.sources.binaryFile.maxLength": "1000"}):
        assert (
            collect_sorted_rows(compute_fingerprints(read_drop_folder(spark, folder)))
            == large_file_fingerprints
        )


def test_large_folder_skips_size_measurement_and_yields_same_chunks(
    spark, drop, monkeypatch
):
    file_contents = {
        "small.csv": "a,b\n1,2\n",
        "large.csv": "a,b\n" + "3,4\n" * 9,
        "empty.csv": "",
    }
    files_df = read_drop_folder(spark, write_files(drop, file_contents))
    expected_chunks = collect_sorted_rows(split_into_chunks(files_df))
    monkeypatch.setattr(drop_folder, "MAX_CELL_BYTES", 0)
    monkeypatch.delattr(drop_folder, "MIN_SHARE_BYTES")
    assert collect_sorted_rows(split_into_chunks(files_df)) == expected_chunks
