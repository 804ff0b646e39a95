"""Utilities for materialising intermediate results and running independent steps concurrently."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tillroll.session import WIDE_ROW_SETTINGS, unless_set
from tillroll.sources.filesystem import resolve_path

Result = TypeVar("Result")

MAX_CONCURRENT_STEPS = 8

_materialised_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_materialised_in_scope: ContextVar[list[DataFrame]] = ContextVar("steps_of_block")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named in ``spark.checkpoint.dir``.

    Only a local session without that setting gets a temporary folder instead.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/tillroll-{purpose}-{uuid.uuid4().hex}"


def get_parallelism(spark: SparkSession) -> int:
    """Return the default parallelism, the number of tasks needed to fully utilise the cluster."""
    return spark.sparkContext.defaultParallelism


def materialise(rows: DataFrame, **write_options: object) -> DataFrame:
    """Write ``rows`` to a Parquet table in the checkpoint directory and read it back.

    The table survives executor loss and truncates the lineage. Unlike a plain checkpoint, it has
    accurate size statistics for planning downstream joins. It is deleted by ``drop_materialised``,
    at the end of a ``temporary_steps`` block, or otherwise when the application exits.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "step")
    with unless_set(spark, WIDE_ROW_SETTINGS):
        rows.write.mode("errorifexists").options(**write_options).parquet(path)
    filesystem, hadoop_path = resolve_path(spark, path)
    filesystem.deleteOnExit(hadoop_path)
    materialised_df = spark.read.schema(rows.schema).parquet(path)
    _materialised_paths[materialised_df] = path
    _materialised_in_scope.get([]).append(materialised_df)
    return materialised_df


def drop_materialised(df: DataFrame) -> None:
    """Delete a table returned by ``materialise``. This is a no-op for any other DataFrame."""
    if path := _materialised_paths.pop(df, None):
        filesystem, hadoop_path = resolve_path(df.sparkSession, path)
        filesystem.cancelDeleteOnExit(hadoop_path)
        filesystem.delete(hadoop_path, True)


@contextmanager
def temporary_steps() -> Iterator[None]:
    """Drop all tables materialised in the block on exit. Results must be saved before then."""
    materialised_dfs: list[DataFrame] = []
    token = _materialised_in_scope.set(materialised_dfs)
    try:
        yield
    finally:
        _materialised_in_scope.reset(token)
        for df in materialised_dfs:
            drop_materialised(df)


def run_with_cleanup(compute: Callable[[], DataFrame]) -> DataFrame:
    """Run ``compute``, drop its intermediate tables and return its materialised result."""
    with temporary_steps():
        result = compute()
        if result not in _materialised_in_scope.get():
            raise ValueError(
                "the result must be materialised, or it would lose its inputs"
            )
        _materialised_in_scope.get().remove(result)
    _materialised_in_scope.get([]).append(result)
    return result


def materialise_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialise ``rows`` and return it with the named aggregates, computed in the same pass."""
    observation = Observation()
    metric_columns = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return materialise(rows.observe(observation, *metric_columns)), observation.get


def run_concurrently(
    spark: SparkSession, steps: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run independent Spark actions concurrently so that short ones do not leave executors idle.

    If a step fails, pending steps are cancelled and its exception is re-raised.
    """
    pool = ThreadPoolExecutor(MAX_CONCURRENT_STEPS)
    try:
        futures = {
            name: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(step)
            )
            for name, step in steps.items()
        }
        return {name: future.result() for name, future in futures.items()}
    finally:
        pool.shutdown(cancel_futures=True)
