"""DataFrame utilities shared by the corpus operators."""

import os
from collections.abc import Callable
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    octet_length,
    shiftrightunsigned,
    spark_partition_id,
    xxhash64,
)

from tillroll.operators.lookup import estimate_size_bytes, join_lookup
from tillroll.session import unless_set
from tillroll.workspace import run_with_cleanup, materialise, get_parallelism

SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
MIN_BYTES_PER_TASK = 1 << 19
FILE_SPLIT_BYTES = 4 << 20


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic pseudorandom number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)


def partition_salt() -> Column:
    """Return the source partition id as a salt, since identical rows differ in nothing else.

    Unlike a random salt, it is stable across task retries.
    """
    return spark_partition_id().alias("origin")


def get_tokenizer_path(filename: str) -> str:
    """Return the path of a vocabulary file under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a DataFrame that is too small for its file splits to use every core."""
    size_bytes = estimate_size_bytes(df)
    parallelism = get_parallelism(df.sparkSession)
    if not 2 * MIN_BYTES_PER_TASK <= size_bytes < parallelism * FILE_SPLIT_BYTES:
        return df
    return df.repartition(min(parallelism, size_bytes // MIN_BYTES_PER_TASK))


def materialise_and_clean_shuffle(
    rows: DataFrame, **write_options: object
) -> DataFrame:
    """Materialise ``rows`` and have Spark delete the shuffle files as soon as the write finishes.

    Otherwise they stay on disk alongside the next step's shuffle files until garbage collection.
    """
    with unless_set(rows.sparkSession, SHUFFLE_CLEANUP_CONF):
        return materialise(rows, **write_options)


def materialise_result(compute: Callable[..., DataFrame], *args, **kwargs) -> DataFrame:
    """Materialise the result of ``compute`` and delete its intermediate tables."""
    return run_with_cleanup(
        lambda: materialise_and_clean_shuffle(compute(*args, **kwargs))
    )


def balanced_sample(
    documents_df: DataFrame, labels_df: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Sample full texts for classifier training, up to ``max_rows`` rows and ``max_bytes`` bytes.

    ``labels_df`` has ``doc_id`` and ``label``. Sampling is deterministic and interleaves labels so
    that rare classes are represented. Texts larger than an eighth of ``max_bytes`` are skipped.
    The result has ``text``, ``label``, ``label_rows`` (the number of documents with that label)
    and ``turn`` (the sampling order).
    """
    labelled_df = labels_df.select("doc_id", "label").dropna()
    labelled_df = labelled_df.join(
        documents_df.select("doc_id"), "doc_id", "left_semi"
    ).distinct()
    label_counts_df = materialise(
        labelled_df.groupBy("label").agg(count("*").alias("label_rows"))
    )
    sampled_ids_df = (
        join_lookup(labelled_df, label_counts_df, ["label"], "inner")
        .withColumn(
            "turn", deterministic_uniform("doc_id", "label") * col("label_rows")
        )
        .filter(col("turn") < max_rows)
        .orderBy("turn")
        .limit(max_rows)
    )
    sample_df = materialise(
        documents_df.select("doc_id", text_or_empty().alias("text"))
        .join(broadcast(sampled_ids_df), "doc_id")
        .select(
            "text", "label", "label_rows", "turn", octet_length("text").alias("bytes")
        )
        .filter(col("bytes") <= max_bytes // 8)
        .distinct()
    )
    sorted_rows = sample_df.select("turn", "bytes").orderBy("turn").take(max_rows)
    cumulative_bytes = accumulate(row.bytes for row in sorted_rows)
    cutoff = max(
        (
            row.turn
            for row, size in zip(sorted_rows, cumulative_bytes)
            if size <= max_bytes
        ),
        default=-1.0,
    )
    return sample_df.filter(col("turn") <= cutoff).drop("bytes")
