"""Score document likelihood under a subword unigram model and a word-count baseline.

Subword pieces never span whitespace, so a document's lattice is a chain of word lattices, and its
marginal probability is the product of their marginals and the end token's probability. Each
distinct word is therefore counted and scored once, in a table that grows with the corpus. The most
frequent words are broadcast. Only the remaining words are joined, so the join has no hot keys.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    signum,
)

from tillroll.llm.batches import (
    limit_batch_bytes,
    map_batches,
    map_column,
    sizes_to_offsets,
)
from tillroll.llm.corpus import (
    materialise_and_clean_shuffle,
    repartition_if_small,
    text_or_empty,
)
from tillroll.llm.lattice import PieceModel
from tillroll.workspace import materialise

TEXT_BYTES_PER_STEP = 16 << 20
WORD_BYTES_PER_STEP = 1 << 18
MAX_COMMON_WORD_LENGTH = 64
# The vocabulary's original scores act as a prior worth this many pieces of training text.
PRIOR_COUNT = 1_000.0

_SCORE_COLUMNS = ("n_known", "log_count", "score")


def score_likelihood(
    documents: DataFrame,
    model: PieceModel,
    training: Column,
    passes: int = 2,
    common_words: int = 250_000,
) -> DataFrame:
    """Fit the model on the rows where ``training`` is true and score every document's full text.

    Texts are tokenised by lower-casing A-Z, splitting on ASCII whitespace and appending an end
    token. The model's vocabulary is fixed. Its weights are fitted to all training words in
    ``passes`` iterations of expectation maximisation, or used as given if ``passes`` is 0.

    Returns one row per input row with ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens
    seen in training), ``train_tokens``, ``base_score`` (log10 probability from token counts with
    add-one smoothing), ``score`` (log10 probability marginalised over all segmentations) and
    per-token ``perplexity``.

    Null text is treated as empty and has only the end token. A null ``training`` is treated as
    false. Duplicate rows are counted and scored separately, other columns are ignored, and empty
    input returns no rows. ``common_words`` limits the broadcast size without affecting the result.
    """
    texts = repartition_if_small(documents).select(
        col("doc_id").cast("long"),
        (~coalesce(training, lit(False))).alias("held_out"),
        text_or_empty().alias("text"),
    )
    word_counts = materialise_and_clean_shuffle(
        map_batches(
            texts.drop("doc_id"), _count_words, "word string, trained long, seen long"
        )
        .groupBy("word")
        .agg(F.sum("trained").alias("trained"), F.sum("seen").alias("seen"))
    )
    train_counts = word_counts.filter("trained > 0").select("word", "trained")
    n_train_docs = texts.filter("NOT held_out").count()
    n_train_words, vocab_size = train_counts.agg(F.sum("trained"), F.count("*")).first()
    n_train_tokens = (n_train_words or 0) + n_train_docs
    vocab_size = vocab_size + bool(n_train_docs)

    fitted = model
    for _ in range(passes):
        fitted = model.adapted(
            _expected_counts(train_counts, fitted, n_train_docs), PRIOR_COUNT
        )
    doc_scores = _aggregate_word_scores(
        texts, materialise(_score_words(word_counts, fitted)), common_words
    )

    log_denominator = math.log10(n_train_tokens + vocab_size + 1)
    score = col("score") + fitted.end_weight / math.log(10)
    return doc_scores.select(
        "doc_id",
        "held_out",
        "n_tokens",
        (col("n_known") + int(n_train_docs > 0)).cast("long").alias("n_known"),
        lit(n_train_tokens).cast("long").alias("train_tokens"),
        (
            col("log_count")
            + math.log10(n_train_docs + 1)
            - col("n_tokens") * log_denominator
        ).alias("base_score"),
        score.alias("score"),
        F.pow(10, -score / col("n_tokens")).alias("perplexity"),
    )


def _tokenize_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct words, plus the word index and row index of each occurrence."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = tokens.flatten().dictionary_encode()
    words = encoded.dictionary
    word_indices = encoded.indices.to_numpy()
    non_empty = word_indices != pc.index(words, "").as_py()
    row_indices = np.repeat(
        np.arange(len(texts), dtype=np.int32), tokens.value_lengths()
    )
    return words, word_indices[non_empty], row_indices[non_empty]


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in limit_batch_bytes(batches, "text", TEXT_BYTES_PER_STEP):
        words, word_indices, row_indices = _tokenize_words(batch["text"])
        held_out = batch["held_out"].to_numpy(zero_copy_only=False)[row_indices]
        train_counts = np.bincount(word_indices[~held_out], minlength=len(words))
        counts = np.bincount(word_indices, minlength=len(words))
        yield pa.record_batch(
            {"word": words, "trained": train_counts, "seen": counts}
        ).filter(counts > 0)


def _expected_counts(
    train_counts: DataFrame, model: PieceModel, n_train_docs: int
) -> np.ndarray:
    broadcast_model = train_counts.sparkSession.sparkContext.broadcast(model)

    def run_e_step(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expected = np.zeros(len(broadcast_model.value.log_weights))
        for batch in limit_batch_bytes(batches, "word", WORD_BYTES_PER_STEP):
            expected += broadcast_model.value.expected_counts(
                batch["word"], batch["trained"].to_numpy()
            )
        yield pa.record_batch(
            {"piece": np.flatnonzero(expected), "uses": expected[expected != 0]}
        )

    totals = (
        map_batches(train_counts, run_e_step, "piece long, uses double")
        .groupBy("piece")
        .sum("uses")
    )
    piece_ids, piece_counts = (column.to_numpy() for column in totals.toArrow().columns)
    counts = np.zeros(len(model.log_weights))
    counts[piece_ids], counts[-1] = piece_counts, n_train_docs
    return counts


def _score_words(word_counts: DataFrame, model: PieceModel) -> DataFrame:
    """Compute each word's per-occurrence contribution to a document's ``_SCORE_COLUMNS``."""
    spark = word_counts.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)

    def score_batch(words: pa.Array) -> pa.Array:
        return pa.array(broadcast_model.value.log_probabilities(words) / math.log(10))

    return word_counts.select(
        "word",
        "seen",
        signum("trained").alias("n_known"),
        log10(col("trained") + 1).alias("log_count"),
        map_column(
            spark, score_batch, [col("word")], "double", WORD_BYTES_PER_STEP
        ).alias("score"),
    )


def _aggregate_word_scores(
    texts: DataFrame, word_scores: DataFrame, common_words: int
) -> DataFrame:
    """Compute ``n_tokens`` for each text and sum ``_SCORE_COLUMNS`` over its words."""
    broadcast_scores = texts.sparkSession.sparkContext.broadcast(
        _most_frequent_words(word_scores, common_words)
    )

    def sum_common_scores(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in limit_batch_bytes(batches, "text", TEXT_BYTES_PER_STEP // 2):
            yield _sum_common_words(batch, broadcast_scores.value)

    score_fields = ", ".join(f"{name} double" for name in _SCORE_COLUMNS)
    schema = f"doc_id long, held_out boolean, n_tokens long, {score_fields}, rare array<string>"
    common_sums = materialise(
        map_batches(texts, sum_common_scores, schema).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    rare_sums = (
        common_sums.select("row", explode("rare").alias("word"))
        .join(word_scores, "word")
        .groupBy("row")
        .agg(*(F.sum(name).alias(f"rare_{name}") for name in _SCORE_COLUMNS))
    )
    totals = {
        name: col(name) + coalesce(f"rare_{name}", lit(0)) for name in _SCORE_COLUMNS
    }
    return common_sums.join(rare_sums, "row", "left").withColumns(totals)


def _most_frequent_words(word_scores: DataFrame, limit: int) -> pa.Table:
    """Return up to ``limit`` short words, each more frequent than any excluded short word."""
    short_words = word_scores.filter(octet_length("word") <= MAX_COMMON_WORD_LENGTH)
    frequency_bucket = floor(4 * log2("seen"))
    histogram = sorted(
        short_words.groupBy(frequency_bucket).count().collect(), reverse=True
    )
    within_limit = np.cumsum([count for _, count in histogram]) <= limit
    top_words = short_words.filter(
        frequency_bucket.isin(
            [bucket for (bucket, _), fits in zip(histogram, within_limit) if fits]
        )
    )
    return top_words.drop("seen").toArrow().combine_chunks()


def _sum_common_words(batch: pa.RecordBatch, common_scores: pa.Table) -> pa.RecordBatch:
    words, word_indices, row_indices = _tokenize_words(batch["text"])
    lookup_indices = (
        pc.index_in(words, common_scores["word"]).fill_null(-1).to_numpy()[word_indices]
    )
    rare_indices = np.flatnonzero(lookup_indices < 0)
    rare_offsets = sizes_to_offsets(
        np.bincount(row_indices[rare_indices], minlength=len(batch))
    )
    sums = {
        name: np.bincount(
            row_indices,
            np.append(common_scores[name].to_numpy(), 0)[lookup_indices],
            len(batch),
        )
        + 0.0
        for name in _SCORE_COLUMNS
    }
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "held_out": batch["held_out"],
            "n_tokens": np.bincount(row_indices, minlength=len(batch)) + 1,
            **sums,
            "rare": pa.ListArray.from_arrays(
                rare_offsets, words.take(word_indices[rare_indices])
            ),
        }
    )
