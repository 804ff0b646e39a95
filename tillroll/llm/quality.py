"""Score document quality with a byte-level convolutional network.

The network is trained in a single task on a bounded sample of labelled documents. Its few thousand
weights are then sent to every task, so full texts can be scored without a shuffle.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from tillroll.llm.batches import map_batches, map_column
from tillroll.llm.byte_network import ByteNetwork
from tillroll.llm.corpus import balanced_sample, repartition_if_small, text_or_empty

BYTES_PER_STEP = 1 << 20


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    sample_rows: int = 4_000,
    sample_bytes: int = 16 << 20,
    steps: int = 500,
    seed: int = 0,
) -> ByteNetwork:
    """Train a text-only classifier on ``labels`` (``doc_id`` and a ``quality`` of 0 or 1).

    Training uses a class-balanced sample of full texts, limited to ``sample_rows`` rows and
    ``sample_bytes`` bytes. The output bias is then corrected to the true class prior. Labels other
    than 0 and 1 and labels with no matching document are ignored. If either class is missing, every
    text gets the same score: the smoothed positive rate, which is 0.5 when there are no labels.
    """
    int_labels = labels.select("doc_id", col("quality").cast("int").alias("label"))
    sample = balanced_sample(
        documents, int_labels.filter("label IN (0, 1)"), sample_rows, sample_bytes
    )

    def fit_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = _fit(
            [row for batch in batches for row in batch.to_pylist()], steps, seed
        ).weights
        values = [value.ravel() for value in weights.values()]
        yield pa.record_batch({"name": list(weights), "values": values})

    train_data = sample.repartition(1).sortWithinPartitions("turn", "text")
    train_data = train_data.select(col("text").cast("binary"), "label", "label_rows")
    network = ByteNetwork(seed)
    for name, values in map_batches(
        train_data, fit_partition, "name string, values array<float>"
    ).collect():
        network.weights[name].flat = values
    return network


def score_quality(documents: DataFrame, network: ByteNetwork) -> DataFrame:
    """Return each input row as a ``document`` struct with its ``score`` (probability of label 1).

    Null text is scored as empty text, duplicate rows get the same score, and empty input returns no
    rows.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(network.probabilities(texts.to_pylist()))

    text = text_or_empty().cast("binary")
    scores = map_column(
        documents.sparkSession, score_batch, [text], "double", BYTES_PER_STEP
    )
    return repartition_if_small(documents).select(
        struct("*").alias("document"), scores.alias("score")
    )


def filter_by_quality(
    documents: DataFrame, network: ByteNetwork, threshold: float
) -> DataFrame:
    """Return the unmodified rows whose ``score_quality`` score is at least ``threshold``."""
    return (
        score_quality(documents, network)
        .filter(col("score") >= threshold)
        .select("document.*")
    )


def _fit(sample: list[dict], steps: int, seed: int) -> ByteNetwork:
    class_counts = {0: 0, 1: 0} | {row["label"]: row["label_rows"] for row in sample}
    if not all(class_counts.values()):
        return ByteNetwork(
            seed, prior=(class_counts[1] + 1) / (class_counts[0] + class_counts[1] + 2)
        )
    targets = np.array([row["label"] for row in sample])
    network = ByteNetwork(seed, prior=targets.mean())
    network.fit([row["text"] for row in sample], targets, steps, seed)
    sample_odds = targets.sum() / (len(targets) - targets.sum())
    network.weights["output_bias"] += math.log(
        class_counts[1] / class_counts[0] / sample_odds
    )
    return network
