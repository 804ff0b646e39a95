"""Dirty copies of the smallest tables, filled with the edge cases their schemas allow.

All values here are synthetic test data, including the malformed CSV text.
"""

import random
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import write_tables
from tillroll.schema import SALE_COLUMNS, SALE_RECORD

EDGE_CASE_TEXTS = [
    "",
    " ",
    "NULL",
    "é",
    "é",
    "Ａ",
    "😀" * 60,
    'a,"b"\r\nc',
    " Feed ",
    "x" * 300,
]
EDGE_CASE_NUMBERS = [
    *(
        "",
        " 007 ",
        "+7",
        "-0",
        "3.5",
        "5.",
        ".5",
        "1e3",
        "\t7",
        "7\n",
        "٣",
        "- 7",
        "-0.005",
    ),
    *(
        "2147483648",
        "-2147483648",
        "9223372036854775807",
        "9223372036854775808",
        "99999999.995",
    ),
]
EDGE_CASE_DATES = [
    *("", "2/29/2024", "2/29/2023", "02/05/2024", "2/5/2024", "1/1/0001", "1/1/0000"),
    *("10/10/1582", "12/31/9999", " 1/1/2024", "1/1/2024\n", "2024-01-01", "1/1/24"),
]
EDGE_CASES_BY_TYPE = {
    pa.string(): EDGE_CASE_TEXTS,
    pa.int32(): [0, -1, 2**31 - 1, -(2**31)],
    pa.int64(): [0, -5, 2**63 - 1, -(2**63)],
    pa.float64(): [float("nan"), float("inf"), float("-inf"), 4.25, 4.35, 1.005, -1.25],
    pa.decimal128(10, 2): [
        Decimal("0"),
        Decimal("-99999999.99"),
        Decimal("99999999.99"),
    ],
}


def write_dirty_tables(source_dir: str, output_dir: Path) -> str:
    """Copy the tables, adding nulls, extreme values, duplicates and hot keys (a third of rows)."""
    rng = random.Random(7)

    def read_with_edge_cases(name: str, skip_columns: int = 0) -> list[dict]:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = table.to_pylist()
        for field in list(table.schema)[skip_columns:]:
            choices = [None, None, *_edge_case_values(name, field)]
            for row in rng.sample(rows, max(len(rows) // 25, 2)):
                row[field.name] = rng.choice(choices)
        return rows

    def inject_hot_key(rows: list[dict], *prefixes: str) -> None:
        hot_key = {
            name: value for name, value in rows[0].items() if name.startswith(prefixes)
        }
        for row in rng.sample(rows, len(rows) // 3):
            row.update(hot_key)

    tables = {
        "csv_files": _build_dirty_files(source_dir),
        "fact_sales": read_with_edge_cases("fact_sales"),
    }
    for key in ("customer_id", "product_id", "store_id", "supplier_id", "date_id"):
        inject_hot_key(tables["fact_sales"], key)
    tables["fact_sales"] += [tables["fact_sales"][1]] * 300 + [{}]
    for name in ("staged_sales", "flat_sales"):
        rows = read_with_edge_cases(name, skip_columns=3)
        for prefix in (
            "sale_customer_id",
            "sale_product_id",
            "store_",
            "supplier_name",
        ):
            inject_hot_key(rows, prefix)
        duplicates = [{**rows[1], "row_id": -i} for i in range(1, 100)]
        tables[name] = [*rows, *duplicates, {"row_id": 2**63 - 1}]
    for name in ("dim_customer", "dim_product"):
        rows = read_with_edge_cases(name)
        key = next(iter(rows[0]))
        rows += [{**row, key: rows[0][key]} for row in rows[1:6]]
        tables[name] = list({repr(row): row for row in rows}.values())
    for name in ("dim_store", "dim_supplier"):
        rows = read_with_edge_cases(name, skip_columns=1)
        tables[name] = list(
            {repr(list(row.values())[1:]): row for row in rows}.values()
        )
    tables["dim_date"] = read_with_edge_cases("dim_date", skip_columns=1)
    for name in ("customer", "seller", "product", "store", "supplier", "sale"):
        tables[f"wh_{name}"] = read_with_edge_cases(f"wh_{name}", skip_columns=1)
    for key in ("sale_customer_id", "sale_seller_id", "sale_product_id"):
        inject_hot_key(tables["wh_sale"], key)
    links = read_with_edge_cases("wh_store_link", skip_columns=1)
    tables["wh_store_link"] = list({repr(row): row for row in links}.values())
    return write_tables(output_dir, **tables)


def _edge_case_values(table_name: str, field: pa.Field) -> list:
    column_spec = {column.name: column for column in SALE_RECORD}.get(field.name)
    if table_name == "dim_date":
        return []
    if column_spec and field.type == pa.string() and not column_spec.is_text:
        return EDGE_CASE_NUMBERS if column_spec.is_number else EDGE_CASE_DATES
    return EDGE_CASES_BY_TYPE.get(field.type, [])


def _build_dirty_files(source_dir: str) -> list[dict]:
    files = pq.read_table(f"{source_dir}/csv_files.parquet").to_pylist()
    header = ",".join(SALE_COLUMNS)
    sale = {
        "id": "1",
        "sale_date": "3/5/2024",
        "sale_total_price": "9.995",
        "store_phone": "1",
    }
    record = ",".join(sale.get(name, "") for name in SALE_COLUMNS)
    file_contents = {
        "again.csv": files[0]["file_text"],
        "again.txt": files[0]["file_text"],
        "empty.csv": "",
        "empty too.csv": "",
        "blank.csv": "\ufeff\r\n\n",
        "header only.csv": header,
        "_marked.csv": f"\ufeff{header}\r\n\r\n{record}\n\n{record}\r\n",
        "few columns.csv": 'store_name,id\n"",\nNULL," 7"\n"a""b"c"d,\\\nx\ry,"2\r\n"\r\n',
        "one column.csv": 'id\n""\n \n',
        "cut off.csv": f'{header}\n{record}\n1,"never closed,\r\n',
        "too many.csv": "\n".join([header, *[record] * 400, f"{record},extra"]),
        "repeated name.csv": "id,id,store_name,id\n1,2,3,4\n",
        "unknown name.csv": 'id,,"",ID\n1,2,3,4\n',
    }
    arrived_at = datetime(2024, 3, 31, 2, 30)
    return files + [
        {"file_name": name, "arrived_at": arrived_at, "file_text": text}
        for name, text in file_contents.items()
    ]
