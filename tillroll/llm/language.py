"""Identify a document's language by choosing the character model with the lowest cross-entropy.

The models are estimated on the executors from a bounded sample of labelled documents. Part of the
sample is first held out to calibrate the rejection threshold and the confidence scores.
Identification takes a single pass without a shuffle.
"""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from tillroll.llm.batches import limit_batch_bytes, map_batches, map_column
from tillroll.llm.corpus import (
    balanced_sample,
    repartition_if_small,
    deterministic_uniform,
)
from tillroll.llm.kneser_ney import (
    CharacterModel,
    NormalizedCharacters,
    NGrams,
    HashTable,
)

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"
CHARACTERS_PER_STEP = 1 << 20
HOLDOUT_FRACTION = 0.2
# Beyond about this many characters, entropy varies with the type of text, not with sampling noise.
STEADY_LENGTH = 400

_HASH_TABLES_SCHEMA = (
    "label string, fit string, place long, hashes binary, values binary"
)


class LanguageModel(NamedTuple):
    """One character model per language, sorted by language name, with calibration parameters.

    ``usual`` is each language's baseline cross-entropy, ``tolerance`` is the maximum accepted
    ``excess`` over that baseline, and ``sharpness`` scales entropy differences into log odds.
    """

    languages: list[str]
    models: list[CharacterModel]
    usual: np.ndarray
    tolerance: float = np.inf
    sharpness: float = 1.0

    def entropies(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's cross-entropy per language, in bits per character, and its length."""
        characters = NormalizedCharacters(texts, len(self.models[0].shares))
        bits = np.zeros((len(texts), len(self.models)))
        for start in range(0, characters.sizes.sum(), CHARACTERS_PER_STEP):
            distinct_ngrams, ngram_ids, rows = characters.grams(
                start, start + CHARACTERS_PER_STEP
            )
            ngrams = NGrams(distinct_ngrams)
            for lang_index, model in enumerate(self.models):
                surprisal = -np.log2(model.probabilities(ngrams))
                bits[:, lang_index] += np.bincount(
                    rows, surprisal[ngram_ids], len(texts)
                )
        lengths = np.maximum(characters.sizes, 1)
        return bits / lengths[:, None], lengths

    def excess(
        self, lang_indices: np.ndarray, entropy: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return entropy above the language baseline, scaled for short texts' higher variance."""
        return (entropy - self.usual[lang_indices]) / np.sqrt(
            1 / lengths + 1 / STEADY_LENGTH
        )


def fit_language_model(
    documents: DataFrame,
    order: int = 4,
    reject_rate: float = 0.01,
    sample_rows: int = 10_000,
    sample_bytes: int = 16 << 20,
) -> LanguageModel:
    """Fit a model on the documents with a non-null ``lang`` and at least one letter in ``text``.

    Whole texts are sampled evenly across languages, up to ``sample_rows`` rows and ``sample_bytes``
    bytes, which also bounds the model's size. The rejection threshold is calibrated to reject about
    ``reject_rate`` of the texts in a known language, or none if the holdout set is too small to
    estimate it.
    """
    labels_df = documents.select("doc_id", col("lang").cast("string").alias("label"))
    sample_df = (
        repartition_if_small(
            balanced_sample(documents, labels_df, sample_rows, sample_bytes)
        )
        .filter(col("text").rlike(LETTER_PATTERN))
        .withColumn("held_back", deterministic_uniform("text") < HOLDOUT_FRACTION)
        .select("label", "held_back", col("text").cast("binary"))
    )
    trial_model, final_model = _estimate_models(sample_df, order)
    holdout_df = sample_df.filter(
        col("held_back") & col("label").isin(trial_model.languages)
    )
    return _calibrate(final_model, trial_model, holdout_df, reject_rate)


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each row's language from its full text alone, keeping the row as struct ``document``.

    ``lang_pred`` is the language with the lowest ``cross_entropy`` in bits per character, with ties
    broken by name. ``score`` is its probability among the known languages, and ``rejected`` is true
    if even that language exceeds the rejection threshold. A text that is null or has no letter is
    rejected as ``und`` with score 0, as is every text if the model has no languages. Duplicate rows
    each get a result, and empty input gives empty output.
    """
    spark = documents.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)
    is_scorable = col("text").rlike(LETTER_PATTERN) & lit(bool(model.languages))

    def identify(texts: pa.Array) -> pa.Array:
        return _identify_batch(broadcast_model.value, texts)

    schema = "lang_pred string, score double, cross_entropy double, rejected boolean"
    text = when(is_scorable, col("text").cast("binary"))
    prediction = map_column(spark, identify, [text], schema, CHARACTERS_PER_STEP)
    predictions_df = repartition_if_small(documents).select(
        struct("*").alias("document"), prediction.alias("verdict")
    )
    return predictions_df.select("document", "verdict.*")


def _identify_batch(model: LanguageModel, texts: pa.Array) -> pa.Array:
    labels = np.full(len(texts), UNDETERMINED, object)
    scores, min_entropy = np.zeros((2, len(texts)))
    is_null = texts.is_null().to_numpy(zero_copy_only=False)
    rejected = is_null.copy()
    if not is_null.all():
        entropies, lengths = model.entropies(texts.drop_null().to_pylist())
        best_lang = entropies.argmin(axis=1)
        is_valid = ~is_null
        labels[is_valid], min_entropy[is_valid] = np.array(model.languages, object)[
            best_lang
        ], entropies.min(axis=1)
        scores[is_valid] = np.exp(
            _log_posteriors(entropies, lengths, model.sharpness).max(axis=1)
        )
        rejected[is_valid] = (
            model.excess(best_lang, min_entropy[is_valid], lengths) > model.tolerance
        )
    columns = [
        pa.array(labels, pa.string()),
        scores,
        pa.array(min_entropy, mask=is_null),
        rejected,
    ]
    return pa.StructArray.from_arrays(
        columns, ["lang_pred", "score", "cross_entropy", "rejected"]
    )


def _log_posteriors(
    entropies: np.ndarray, lengths: np.ndarray, sharpness: float
) -> np.ndarray:
    logits = -sharpness * np.sqrt(lengths)[:, None] * entropies
    return logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)


def _estimate_models(
    sample_df: DataFrame, order: int
) -> tuple[LanguageModel, LanguageModel]:
    """Fit two uncalibrated models: one excluding the holdout set and one on the full sample."""

    def count_batch_ngrams(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in limit_batch_bytes(batches, "text", 4 * CHARACTERS_PER_STEP):
            groups = pa.table(batch).group_by(["label", "held_back"], use_threads=False)
            for group in groups.aggregate([("text", "list")]).to_pylist():
                yield from _count_ngrams(group, order)

    def estimate(counts: pa.Table) -> pa.Table:
        return _build_model_rows(counts, order)

    model_rows = (
        map_batches(
            sample_df,
            count_batch_ngrams,
            "label string, gram array<int>, trial long, final long",
        )
        .groupBy("label", "gram")
        .agg(F.sum("trial").alias("trial"), F.sum("final").alias("final"))
        .groupBy("label")
        .applyInArrow(estimate, _HASH_TABLES_SCHEMA)
        .toArrow()
    )
    tables_by_fit = {"trial": {}, "final": {}}
    for row in model_rows.sort_by(
        [("label", "ascending"), ("place", "ascending")]
    ).to_pylist():
        table = HashTable(
            np.frombuffer(row["hashes"], "u8"), np.frombuffer(row["values"], "f4")
        )
        tables_by_fit[row["fit"]].setdefault(row["label"], []).append(table)
    trial_model, final_model = (
        LanguageModel(
            list(tables_by_lang),
            [
                CharacterModel(tables[:order], tables[order:])
                for tables in tables_by_lang.values()
            ],
            np.zeros(len(tables_by_lang)),
        )
        for tables_by_lang in tables_by_fit.values()
    )
    return trial_model, final_model


def _count_ngrams(group: dict, order: int) -> Iterator[pa.RecordBatch]:
    characters = NormalizedCharacters(group["text_list"], order)
    for start in range(0, characters.sizes.sum(), CHARACTERS_PER_STEP):
        distinct_ngrams, ngram_ids, _ = characters.grams(
            start, start + CHARACTERS_PER_STEP
        )
        counts = np.bincount(ngram_ids)
        code_points = distinct_ngrams.ravel().astype(np.int32)
        yield pa.record_batch(
            {
                "label": pa.repeat(group["label"], len(counts)),
                "gram": pa.ListArray.from_arrays(
                    order * np.arange(len(counts) + 1), code_points
                ),
                "trial": counts * (not group["held_back"]),
                "final": counts,
            }
        )


def _build_model_rows(counts: pa.Table, order: int) -> pa.Table:
    """Estimate one language's trial and final models and serialise their hash tables as rows."""
    code_points = counts["gram"].combine_chunks().flatten().to_numpy().astype(np.uint32)
    rows = []
    for fit in ("trial", "final"):
        observed = np.flatnonzero(counts[fit].to_numpy())
        if len(observed):
            ngrams = NGrams(code_points.reshape(-1, order)[observed])
            model = CharacterModel.estimate(ngrams, counts[fit].to_numpy()[observed])
            rows += [
                (
                    counts["label"][0].as_py(),
                    fit,
                    table_index,
                    hashes.tobytes(),
                    values.tobytes(),
                )
                for table_index, (hashes, values) in enumerate(
                    model.shares + model.weights
                )
            ]
    return pa.table(list(zip(*rows)), ["label", "fit", "place", "hashes", "values"])


def _calibrate(
    final_model: LanguageModel,
    trial_model: LanguageModel,
    holdout_df: DataFrame,
    reject_rate: float,
) -> LanguageModel:
    """Calibrate ``final_model`` using the cross-entropies of ``trial_model`` on the holdout set."""
    spark = holdout_df.sparkSession
    broadcast_model = spark.sparkContext.broadcast(trial_model)

    def compute_metrics(texts: pa.Array) -> pa.Array:
        entropies, lengths = broadcast_model.value.entropies(texts.to_pylist())
        return pa.array(np.column_stack([lengths, entropies]).tolist())

    metrics = map_column(
        spark, compute_metrics, [col("text")], "array<double>", CHARACTERS_PER_STEP
    )
    metric_rows = holdout_df.select("label", metrics).collect()
    if not metric_rows:
        return final_model
    labels, metrics = map(np.array, zip(*metric_rows))
    lengths, entropies = metrics[:, 0], metrics[:, 1:]
    one_hot = labels[:, None] == np.array(trial_model.languages)
    label_entropy = entropies[one_hot]

    # Label smoothing prevents overconfident scores when no text is misclassified.
    targets = (len(labels) * one_hot + 1 / one_hot.shape[1]) / (len(labels) + 1)
    sharpness = max(
        np.geomspace(0.01, 10, 40),
        key=lambda candidate: (
            targets * _log_posteriors(entropies, lengths, candidate)
        ).sum(),
    )
    baselines = [
        np.median(label_entropy[labels == lang] if lang in labels else label_entropy)
        for lang in final_model.languages
    ]
    calibrated = final_model._replace(
        usual=np.array(baselines), sharpness=float(sharpness)
    )
    excess = calibrated.excess(
        [final_model.languages.index(label) for label in labels], label_entropy, lengths
    )
    n_accepted = int(np.ceil((len(excess) + 1) * (1 - reject_rate)))
    return calibrated._replace(
        tolerance=float(np.append(np.sort(excess), np.inf)[n_accepted - 1])
    )
