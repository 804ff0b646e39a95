"""Tests for the CLI, run in the shared test Spark session."""

import pytest

from tests.support import assert_same_rows, collect_sorted_rows, run_sql
from tillroll.cli import JOBS, build_parser, main
from tillroll.plans.reports.sql import YEARLY_REVENUE


def test_help_lists_every_job():
    assert set(JOBS) <= set(build_parser().format_help().split())


@pytest.mark.parametrize(
    "line, options",
    [
        ("typed_sales in --strict", {"output": None, "strict": True}),
        ("unit_price_outliers in --factor 5", {"factor": 5}),
        (
            "publish_all in --targets graph documents",
            {"targets": ["graph", "documents"]},
        ),
    ],
)
def test_job_parameters_are_exposed_as_cli_options(line, options):
    assert vars(build_parser().parse_args(line.split())).items() >= options.items()


def test_save_option_writes_result_as_parquet(spark, tiny_tables, tmp_path):
    main(["report_yearly_revenue", tiny_tables, "--save", f"{tmp_path}/years"])
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/years"), run_sql(tiny_tables, YEARLY_REVENUE)
    )


def test_job_output_can_be_queried_by_downstream_job(tiny_tables, lake, capsys):
    main(["star_dim_store", tiny_tables, "--output", lake.folder])
    main(
        [
            "run_sql",
            lake.folder,
            "--query",
            "SELECT max(store_id) AS stores FROM dim_store",
        ]
    )
    assert (
        f"{len(collect_sorted_rows(lake.read('dim_store')))}|"
        in capsys.readouterr().out
    )
