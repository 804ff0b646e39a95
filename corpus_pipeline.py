"""Five-stage pipeline that turns raw documents into token files for training.

Each stage consumes the full output of the previous one. Its result is materialised as Parquet in
the checkpoint directory and read back, so losing an executor never forces recomputing more than one
stage. The stage's intermediate tables and the previous result are then deleted, so the directory
never holds more than two versions of the corpus. All stages but the last preserve the input schema,
including extra columns, and return an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm import decontamination, mixing, near_copies, quality, queries
from tillroll.llm.corpus import materialise_result
from tillroll.workspace import drop_materialised


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality model trained on the labels in ``sf_dir``. Null text
    is treated as empty, and duplicate rows are kept or dropped together."""
    model = queries.quality_model(spark, sf_dir)
    return quality.filter_by_quality(docs, model, queries.QUALITY_THRESHOLD)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster, and one row per id. Texts with no words
    and rows with a null id are not clustered."""
    return near_copies.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents contaminated by the benchmark in ``sf_dir`` and remove matching spans from the
    rest. Null texts are kept, and duplicate rows are treated identically."""
    return decontamination.decontaminate(
        docs, queries.table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target size, emitting each row at most twice. Null sources form
    their own group, null text has zero words, and duplicate rows count as separate documents.
    """
    return mixing.mix_documents(docs, **queries.MIX_OPTIONS)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write all rows, including duplicates, to token files, then read back and summarise each row.
    Files go to ``spark.tillroll.tokens.folder``, or to the checkpoint directory if it is unset.
    Null text produces only the end-of-text token, and null ids sort first."""
    return queries.export_and_verify(docs)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", drop_near_copies),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final result."""
    docs = queries.table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialise_result(stage, spark, docs, sf_dir)
        drop_materialised(previous_docs)
    return docs
