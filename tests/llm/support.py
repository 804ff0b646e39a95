"""Small synthetic test corpora, including deliberate edge cases."""

import random
from collections.abc import Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    """score size copies row document bucket word names label held_out text_hash place
    start target weight hits class_id""".split()
)


def random_text(seed: int, num_words: int, vocab_size: int = 5_000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def edge_case_rows(long_text_words: int = 30_000) -> list[tuple]:
    """Return rows with nulls in every column, empty and very long texts, a duplicate row, and a
    duplicate id with different texts."""
    duplicate_row = (6, random_text(1, 80), "en", "a", 0)
    return [
        (1, None, None, None, None),
        (2, "", "en", "a", 0),
        (3, " \t\r\n\x0b\x0c", "en", "b", 6),
        (4, "One\x00two É😀 a b <|endoftext|>  <|endoftext|>", "fr", "é", None),
        (5, random_text(0, long_text_words), "en", "a", 1),
        duplicate_row,
        duplicate_row,
        (7, "first text", "de", None, 10),
        (7, "second text", "de", None, 11),
        (None, "no id at all", "en", "b", 12),
        (-(2**63), "x" * 3_000, "en", "b", 3_000),
    ]


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a three-partition documents DataFrame with extra columns to expose name collisions."""
    df = create_df(spark, DOCUMENTS_SCHEMA, rows).repartition(3)
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMN_NAMES})


def documents_from_texts(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    return documents(spark, list(enumerate(texts)))


def read_parquet_rows(sf_dir: str, table_name: str = "documents") -> list[dict]:
    return pq.read_table(f"{sf_dir}/{table_name}.parquet").to_pylist()


def skewed_documents(
    spark: SparkSession, num_rows: int, crowd_id: int | None
) -> DataFrame:
    """Create three-word documents in 16 partitions, where every second row is an exact duplicate
    with the hot key ``crowd_id``."""
    is_hot_key = col("id") % 2 == 0
    return spark.range(0, num_rows, 1, 16).select(
        when(is_hot_key, lit(crowd_id)).otherwise(col("id")).alias("doc_id"),
        when(is_hot_key, "the same again")
        .otherwise(expr("'text number ' || id"))
        .alias("text"),
        lit("a").alias("source"),
    )
