"""Full-table queries for each corpus operator, taking a Spark session and a source directory.

The directory holds ``documents``, ``embeddings``, ``benchmark`` and ``labels`` as Parquet tables.
For operators that produce texts or files, the query returns their sizes and digests.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, coalesce, col, crc32, lit, sha2, size

from tillroll.llm import (
    decontamination,
    language,
    likelihood,
    mixing,
    near_copies,
    neighbours,
    quality,
    repeats,
    surrogates,
    token_files,
)
from tillroll.llm.byte_network import ByteNetwork
from tillroll.llm.corpus import get_tokenizer_path
from tillroll.llm.lattice import PieceModel
from tillroll.session import get_settings_by_prefix
from tillroll.workspace import new_scratch_path

log = logging.getLogger(__name__)

MIX_OPTIONS = {
    "weights": mixing.round_robin_weights([5, 2, 1]),
    "volume": 1.5,
    "max_copies": 2,
}
QUALITY_THRESHOLD = 0.3


def table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{name}.parquet")


def assign_fold(doc_id: str, num_folds: int) -> Column:
    """Assign a fold for train/holdout splits: the document id's CRC-32 modulo ``num_folds``."""
    return crc32(col(doc_id).cast("string")) % num_folds


def lattice_likelihood(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's log10 probability over all subword segmentations and by word counts."""
    model = PieceModel.from_sentencepiece(get_tokenizer_path("piece_bpe_32k.model"))
    documents = table(spark, source, "documents")
    return likelihood.score_likelihood(
        documents, model, training=assign_fold("doc_id", 7) != 2
    )


def tree_neighbours(spark: SparkSession, source: str) -> DataFrame:
    """Find the top 20 inner-product neighbours of each embedding whose id is divisible by 20."""
    index = neighbours.build_index(table(spark, source, "embeddings"))
    return neighbours.nearest_neighbours(index, col("vec_id") % 20 == 0, k=20)


def language_id(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language with character models trained on 80% of the documents."""
    documents = table(spark, source, "documents")
    model = language.fit_language_model(documents.filter(assign_fold("doc_id", 5) != 0))
    return language.identify_language(documents, model).select(
        "document.doc_id",
        _is_held_out(),
        "lang_pred",
        "score",
        "cross_entropy",
        "rejected",
    )


def suffix_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Remove all 200-byte substrings repeated in the corpus and summarise each resulting text."""
    return repeats.remove_repeats(table(spark, source, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "CAST(size(spans) AS long) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def jaccard_join(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's cluster and link count (five-word shingles, Jaccard threshold 0.8)."""
    return near_copies.similarity_join(table(spark, source, "documents"))


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Summarise each document's 13-gram overlap with the benchmark: words and items matched."""
    contamination = decontamination.find_contamination(
        table(spark, source, "documents"), table(spark, source, "benchmark")
    )
    return contamination.select(
        "document.doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
        "longest_match",
    )


def token_export(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write all documents to Simple-8b token files, then read back and summarise each document."""
    return export_and_verify(table(spark, source, "documents"), output)


def export_and_verify(documents: DataFrame, output: str | None = None) -> DataFrame:
    """Run the ``token_export`` query on any DataFrame of documents.

    Files are written to ``output``, falling back to ``spark.tillroll.tokens.folder`` and then to
    the shared scratch directory.
    """
    spark = documents.sparkSession
    configured_dir = output or get_settings_by_prefix(spark, "tokens").get("folder")
    output_dir = configured_dir or new_scratch_path(spark, "tokens")
    log.info("token files go to %s", output_dir)
    token_files.write_token_files(
        documents, output_dir, get_tokenizer_path("byte_bpe_50k.json")
    )
    exported = token_files.read_token_files(spark, output_dir)
    return exported.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Count words sampled per document, with source weights 5, 2, 1 and a 150% word budget."""
    plan = mixing.plan_mix(table(spark, source, "documents"), **MIX_OPTIONS)
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def pii_surrogates(spark: SparkSession, source: str) -> DataFrame:
    """Replace the PII in each text with surrogates keyed by ``spark.tillroll.pii.secret``."""
    key = get_settings_by_prefix(spark, "pii").get("secret")
    pseudonymised = surrogates.replace_personal_data(
        table(spark, source, "documents"), key
    )
    return pseudonymised.select("doc_id", "text", "n_replaced")


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's probability of being high quality with a byte-level network."""
    scored = quality.score_quality(
        table(spark, source, "documents"), quality_model(spark, source)
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("document.doc_id", _is_held_out(), "score", predicted)


def quality_model(spark: SparkSession, source: str) -> ByteNetwork:
    """Train the quality classifier on 80% of the labels in ``source``."""
    train_labels = table(spark, source, "labels").filter(assign_fold("doc_id", 5) != 0)
    return quality.fit_quality_model(table(spark, source, "documents"), train_labels)


def _is_held_out() -> Column:
    """Flag documents excluded from classifier training, including any with a null id."""
    return coalesce(assign_fold("document.doc_id", 5) == 0, lit(True)).alias("held_out")
