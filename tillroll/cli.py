"""Command-line interface: ``python -m tillroll JOB SOURCE [options]``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tillroll import streaming
from tillroll.plans import (
    estimates,
    exchange,
    incremental,
    ingest,
    marts,
    models,
    networks,
    publishing,
    quality,
    reports,
    star,
    warehouse,
)
from tillroll.session import WIDE_ROW_SETTINGS, build_session, unless_set

JOB_MODULES = (
    ingest,
    warehouse,
    star,
    reports,
    publishing,
    quality,
    incremental,
    streaming,
    exchange,
    marts,
    estimates,
    networks,
    models,
)
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(module, name) for module in JOB_MODULES for name in module.__all__
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing its keyword parameters as options."""
    parser = argparse.ArgumentParser(
        prog="tillroll", description="Run a sales analytics job."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument("source", help="the folder with the job's input")
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}", **_argparse_kwargs(parameter)
            )
        subparser.add_argument(
            "--save", help="write the returned rows to this new Parquet folder"
        )
        subparser.add_argument(
            "--master", help="the Spark master, if spark-submit sets none"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job_name = options.pop("job")
    save_path = options.pop("save")
    master = options.pop("master")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillroll").setLevel(logging.INFO)

    spark = build_session(f"tillroll {job_name}", master)
    with unless_set(spark, WIDE_ROW_SETTINGS):
        result_df = JOBS[job_name](spark, **options)
        if save_path:
            result_df.write.parquet(save_path)
        else:
            result_df.show(truncate=40)


def _argparse_kwargs(parameter: inspect.Parameter) -> dict:
    default = parameter.default
    if default is inspect.Parameter.empty:
        return {"required": True}
    if isinstance(default, bool):
        return {"action": "store_true"}
    if isinstance(default, tuple):
        return {"nargs": "+", "default": default}
    if default is None:
        return {}
    return {"type": type(default), "default": default, "help": "default: %(default)s"}
