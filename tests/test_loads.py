"""Tests for loading plain folders of files: stored output, rejected files and resumed loads.

All input files are synthetic, and some are deliberately malformed.
"""

import random
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tests.support import (
    write_landing_files,
    assert_same_rows,
    build_sales_csv,
    collect_sorted_rows,
    run_sql,
    stopped_at,
    write_files,
    write_tables,
)
from tillroll.plans import exchange, ingest, warehouse
from tillroll.plans.ingest.sql import TEXT_ROWS, TYPED_ROWS
from tillroll.schema import SALE_COLUMNS


def test_plain_folder_load_matches_parquet_packed_input(spark, tiny_tables, drop):
    packed_files = pq.read_table(f"{tiny_tables}/csv_files.parquet").to_pylist()
    folder = write_files(
        drop, {file["file_name"]: file["file_text"] for file in packed_files}
    )
    assert_same_rows(
        ingest.csv_load_text(spark, folder), run_sql(tiny_tables, TEXT_ROWS)
    )
    assert_same_rows(
        ingest.csv_load_typed(spark, folder), run_sql(tiny_tables, TYPED_ROWS)
    )


def test_text_load_records_rejected_files_and_is_idempotent(spark, drop, lake):
    files = {
        "sound.csv": "store_name,id\nNULL,1\n",
        "unknown.csv": "id,colour\n1,red\n",
        "repeated.csv": "id,id\n1,2\n",
        "ragged.csv": "id,store_name\n1,a\n2\n",
        "other.CSV": "id\n1\n",
    }
    for _ in range(2):
        loaded_df = ingest.csv_load_text(spark, write_files(drop, files), lake.folder)
    assert collect_sorted_rows(loaded_df.select("file_name", "id", "store_name")) == [
        ("sound.csv", "1", "NULL")
    ]
    assert dict(lake.read("refused_files").select("file_name", "reason").collect()) == {
        "unknown.csv": "unknown_column",
        "repeated.csv": "repeated_column",
        "ragged.csv": "wrong_field_count",
    }


def test_folder_without_csv_files_does_not_truncate_raw_table(
    spark, drop, lake, tmp_path
):
    ingest.csv_load_typed(
        spark, write_files(drop, {"a.csv": build_sales_csv({"id": 1})}), lake.folder
    )
    with pytest.raises(FileNotFoundError):
        ingest.csv_load_typed(
            spark, write_files(tmp_path / "none", {"a.txt": "x"}), lake.folder
        )
    assert lake.read("flat_sales").count() == 1


def test_schema_is_inferred_across_all_files(spark, drop):
    files = {
        "a.csv": 'count,price,code,a.b,Count,,count\n1,2,007,x,,9,5\n 2 ,"",,y,,9,6,extra\n',
        "b.csv": "code,price,count,file_name\n12a,2.5,3000000000,z\n13\n",
        "c.csv": "never filled\n",
    }
    loaded_df = ingest.csv_load_inferred(spark, write_files(drop, files))
    column_values = {
        name: [row[name] for row in sorted(loaded_df.collect())]
        for name in loaded_df.columns
    }
    assert dict(loaded_df.dtypes) == {
        "file_name": "string",
        "record_number": "bigint",
        "extra_fields": "string",
        "code": "string",
        "count": "bigint",
        "price": "double",
        "a.b": "string",
        "file_name_2": "string",
        "Count_2": "string",
        "_c5": "int",
        "count_3": "int",
        "never filled": "string",
    }
    assert column_values["count"] == [1, 2, 3_000_000_000, None]
    assert column_values["price"] == [2.0, None, 2.5, None]
    assert column_values["code"] == ["007", None, "12a", "13"]
    assert column_values["count_3"] == [5, 6, None, None]
    assert column_values["extra_fields"] == [None, '["extra"]', None, None]


def test_inferred_schema_load_keeps_all_records(spark, rough_tables, as_if_large):
    expected_sql = (
        f"SELECT file_name, count(*) AS count FROM ({TYPED_ROWS}) GROUP BY ALL"
    )
    loaded_df = ingest.csv_load_inferred(spark, rough_tables)
    assert_same_rows(
        loaded_df.groupBy("file_name").count(), run_sql(rough_tables, expected_sql)
    )


def test_loads_file_with_thousands_of_columns(spark, drop):
    column_names = [f"c{i}" for i in range(2_001)]
    values = range(2_001)
    text = f"{','.join(column_names)}\n{','.join(map(str, values))}\n"
    loaded_df = ingest.csv_load_inferred(spark, write_files(drop, {"a.csv": text}))
    assert loaded_df.columns[3:] == column_names and loaded_df.first()[3:] == tuple(
        values
    )


def test_large_numbers_keep_full_precision(spark, drop):
    large_int = "123456789012345678901"
    overflow_int = "9" * 39
    folder = write_files(
        drop, {"a.csv": f"a,b,c\n{large_int},{large_int},{overflow_int}\n-1,0.25,1\n"}
    )
    assert collect_sorted_rows(
        ingest.csv_load_inferred(spark, folder).select("a", "b", "c")
    ) == [
        (-1, Decimal("0.25"), "1"),
        (int(large_int), int(large_int), overflow_int),
    ]


def test_hidden_empty_and_header_only_files_match_parquet_packed_input(
    spark, drop, tmp_path
):
    file_contents = {
        "a.csv": "id\n1\n",
        "_b.csv": "id\n2\n",
        ".c.csv": "id\n1\n",
        "head.csv": "id",
    }
    file_contents |= {
        "empty +1%.csv": "",
        "_empty.csv": "",
        "_note.txt": "x",
        "none.txt": "",
    }
    file_rows = [
        {"file_name": name, "file_text": text} for name, text in file_contents.items()
    ]
    plain_dir = write_landing_files(drop, 1, file_contents)
    packed_dir = write_tables(tmp_path / "packed", csv_files=file_rows)
    for job in (ingest.csv_header_check, ingest.csv_load_text, ingest.csv_load_resume):
        assert_same_rows(job(spark, plain_dir), job(spark, packed_dir))


def test_export_round_trips_arbitrary_text_and_rerun_adds_no_duplicates(
    spark, tmp_path, lake
):
    rng = random.Random(3)
    tokens = [
        '"',
        ",",
        "\n",
        "\r",
        "\r\n",
        "\\",
        " ",
        "#",
        "NULL",
        "é",
        "\ufeff",
        "\0",
        "\t",
    ]

    def random_text() -> str | None:
        return rng.choice([None, "".join(rng.choices(tokens, k=rng.randrange(4)))])

    sales = [{name: random_text() for name in SALE_COLUMNS} for _ in range(200)] + [
        {},
        {},
    ]
    tables_dir = write_tables(tmp_path / "tables", staged_sales=sales)
    for records_per_file in (50, 150):
        round_trip_df = exchange.csv_folder_export(
            spark, tables_dir, lake.folder, records_per_file
        )
    assert_same_rows(
        round_trip_df, run_sql(tables_dir, "FROM staged_sales").select(SALE_COLUMNS)
    )
    assert collect_sorted_rows(lake.read("exported_files").select("record_count")) == [
        (52,),
        (150,),
    ]


@pytest.mark.parametrize(
    "table, finished",
    [("staged_sales", False), ("staged_sales", True), ("load_ledger", False)],
)
def test_interrupted_load_resumes_without_duplicates(
    spark, drop, lake, table, finished
):
    first_batch = {"a.csv": "id\n1\n1\n", "bad.csv": "id\n1,2\n", "note.txt": "id\n3\n"}
    with stopped_at(table, finished=finished):
        ingest.csv_load_resume(
            spark, write_landing_files(drop, 1, first_batch), lake.folder, runs=1
        )
    second_batch = {"again.csv": first_batch["a.csv"], "b.csv": first_batch["note.txt"]}
    ledger_df = ingest.csv_load_resume(
        spark, write_landing_files(drop, 2, second_batch), lake.folder, runs=1
    )
    assert collect_sorted_rows(ledger_df) == [
        ("a.csv", "loaded", 2),
        ("again.csv", "duplicate", 0),
        ("b.csv", "loaded", 1),
        ("bad.csv", "refused", 0),
        ("note.txt", "ignored", 0),
    ]
    ingest.csv_load_resume(spark, str(drop), lake.folder, runs=1)
    assert sorted(lake.batches("staged_sales")) == ["resume-1", "resume-2"]


def test_customer_attributes_come_from_earliest_arriving_file(spark, drop, lake):
    write_landing_files(
        drop,
        2,
        {
            "a.csv": build_sales_csv(
                {"sale_customer_id": 7, "customer_first_name": "Later"}
            )
        },
    )
    sales = [
        {"sale_customer_id": "007", "customer_first_name": name}
        for name in ("First", "Next")
    ]
    ingest.csv_load_text(
        spark,
        write_landing_files(drop, 1, {"z.csv": build_sales_csv(*sales)}),
        lake.folder,
    )
    customers_df = warehouse.norm_customer(spark, lake.folder)
    assert collect_sorted_rows(
        customers_df.select("customer_id", "customer_first_name")
    ) == [(7, "First")]
