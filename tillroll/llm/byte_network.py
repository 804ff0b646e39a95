"""A small byte-level convolutional network for document classification, implemented in numpy.

Each document is split into overlapping chunks that cover all of it. Bytes are embedded, convolved
with learned filters and max-pooled per chunk. The pooled features pass through a hidden layer,
whose activations are mean- and max-pooled across chunks and combined into one probability.

Convolution filters cannot detect the repetition of an arbitrary word, so bytes that continue a
repeat of a nearby earlier sequence are replaced with ``REPEAT_SYMBOL`` in the input.
"""

from collections.abc import Iterator, Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillroll.llm.batches import sizes_to_offsets, concat_ranges

CHUNK_SIZE = 192
# The overlap exceeds the kernel width, so every convolution window fits within some chunk.
CHUNK_STRIDE = 176
KERNEL_WIDTH = 6
EMBEDDING_DIM = 8
NUM_FILTERS = 32
HIDDEN_DIM = 24
CHUNKS_PER_STEP = 24
REPEAT_MARKING_BATCH_SIZE = 512
REPEAT_SYMBOL = 256
MAX_REPEAT_DISTANCE = 20
VOCAB_SIZE = 257

Weights = dict[str, np.ndarray]


class ByteNetwork:
    """A byte-level CNN with random initial weights that predicts ``prior`` until it is trained."""

    def __init__(self, seed: int = 0, prior: float = 0.5):
        rng = np.random.default_rng(seed)
        self.weights = {
            "embedding": rng.normal(0, 0.5, (VOCAB_SIZE, EMBEDDING_DIM)),
            "filters": rng.normal(
                0,
                (KERNEL_WIDTH * EMBEDDING_DIM) ** -0.5,
                (KERNEL_WIDTH * EMBEDDING_DIM, NUM_FILTERS),
            ),
            "filter_bias": np.full(NUM_FILTERS, -1.0),
            "hidden": rng.normal(0, NUM_FILTERS**-0.5, (NUM_FILTERS, HIDDEN_DIM)),
            "hidden_bias": np.zeros(HIDDEN_DIM),
            "output": np.zeros(2 * HIDDEN_DIM),
            "output_bias": np.array([np.log(prior / (1 - prior))]),
        }
        self.weights = {
            name: value.astype(np.float32) for name, value in self.weights.items()
        }

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        """Predict the probability of label 1 for each full text."""
        chunks, offsets = split_into_chunks(texts)
        max_pooled = np.concatenate(
            [conv.max(axis=0) for conv in self._convolve(chunks)]
        )
        _, _, logits = self._combine(max_pooled, offsets)
        return _sigmoid(logits)

    def fit(
        self,
        texts: Sequence[bytes],
        labels: np.ndarray,
        steps: int,
        seed: int = 0,
        batch_size: int = 16,
        learning_rate: float = 0.02,
    ) -> None:
        """Minimise the logistic loss with Adam, decaying the learning rate linearly to zero.

        Each batch is augmented with a short excerpt of one of its texts, so the network does not
        treat short length as a signal unless the labels support it.
        """
        rng = np.random.default_rng(seed)
        first_moments = {
            name: np.zeros_like(value) for name, value in self.weights.items()
        }
        second_moments = {
            name: np.zeros_like(value) for name, value in self.weights.items()
        }
        for step in range(1, steps + 1):
            indices = rng.integers(len(texts), size=batch_size)
            batch = [texts[row] for row in indices]
            start = rng.integers(len(batch[0]) + 1)
            excerpt = batch[0][start : start + int(CHUNK_SIZE ** rng.random())]
            gradients = self.gradients(
                [*batch, excerpt], labels[[*indices, indices[0]]]
            )
            step_size = (
                learning_rate
                * (1 - (step - 1) / steps)
                * (1 - 0.99**step) ** 0.5
                / (1 - 0.9**step)
            )
            for name, gradient in gradients.items():
                first_moments[name] += 0.1 * (gradient - first_moments[name])
                second_moments[name] += 0.01 * (gradient**2 - second_moments[name])
                self.weights[name] -= (
                    step_size
                    * first_moments[name]
                    / (np.sqrt(second_moments[name]) + 1e-6)
                )

    def gradients(self, texts: Sequence[bytes], labels: np.ndarray) -> Weights:
        """Compute gradients of the mean logistic loss. Max pooling routes them only to maxima."""
        weights = self.weights
        chunks, offsets = split_into_chunks(texts)
        pooled = [
            (conv.max(axis=0), conv.argmax(axis=0)) for conv in self._convolve(chunks)
        ]
        max_pooled, positions = map(np.concatenate, zip(*pooled))
        hidden, text_features, logits = self._combine(max_pooled, offsets)

        counts = np.diff(offsets)
        text_indices = np.repeat(np.arange(len(texts)), counts)
        grad_logits = (_sigmoid(logits) - labels) / len(texts)
        is_max = hidden == text_features[text_indices, HIDDEN_DIM:]
        ties = np.add.reduceat(is_max, offsets[:-1], dtype=np.int64)[text_indices]
        grad_mean = weights["output"][:HIDDEN_DIM] / counts[text_indices, None]
        grad_max = weights["output"][HIDDEN_DIM:] * is_max / ties
        grad_hidden = (
            grad_logits[text_indices, None] * (grad_mean + grad_max) * (1 - hidden**2)
        )
        grad_conv = grad_hidden @ weights["hidden"].T

        # Accumulate the gradient per filter, kernel position and input symbol.
        max_windows = sliding_window_view(chunks, KERNEL_WIDTH, axis=1)[
            np.c_[: len(chunks)], positions
        ]
        flat_indices = max_windows + VOCAB_SIZE * np.arange(
            NUM_FILTERS * KERNEL_WIDTH
        ).reshape(NUM_FILTERS, KERNEL_WIDTH)
        grad_symbols = np.bincount(
            flat_indices.ravel(),
            grad_conv.repeat(KERNEL_WIDTH),
            NUM_FILTERS * KERNEL_WIDTH * VOCAB_SIZE,
        )
        grad_symbols = grad_symbols.reshape(NUM_FILTERS * KERNEL_WIDTH, VOCAB_SIZE)
        return {
            "embedding": grad_symbols.T
            @ weights["filters"].T.reshape(NUM_FILTERS * KERNEL_WIDTH, EMBEDDING_DIM),
            "filters": (grad_symbols @ weights["embedding"]).reshape(NUM_FILTERS, -1).T,
            "filter_bias": grad_conv.sum(axis=0),
            "hidden": (max_pooled + weights["filter_bias"]).T @ grad_hidden,
            "hidden_bias": grad_hidden.sum(axis=0),
            "output": text_features.T @ grad_logits,
            "output_bias": grad_logits.sum(keepdims=True),
        }

    def _convolve(self, chunks: np.ndarray) -> Iterator[np.ndarray]:
        """Yield feature maps with axes (position, chunk, filter) for each batch of chunks."""
        filters = self.weights["filters"]
        for start in range(0, len(chunks), CHUNKS_PER_STEP):
            batch = chunks[start : start + CHUNKS_PER_STEP]
            embedded = (
                self.weights["embedding"].take(batch, axis=0).reshape(len(batch), -1)
            )
            windows = sliding_window_view(embedded, len(filters), axis=1)[
                :, ::EMBEDDING_DIM
            ]
            conv = windows.transpose(1, 0, 2).reshape(-1, len(filters)) @ filters
            yield conv.reshape(-1, len(batch), NUM_FILTERS)

    def _combine(
        self, max_pooled: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the hidden activations per chunk, their mean and max per text, and the logits."""
        weights = self.weights
        features = max_pooled.astype(np.float64) + weights["filter_bias"]
        hidden = np.tanh(features @ weights["hidden"] + weights["hidden_bias"])
        mean = np.add.reduceat(hidden, offsets[:-1]) / np.diff(offsets)[:, None]
        text_features = np.hstack([mean, np.maximum.reduceat(hidden, offsets[:-1])])
        return (
            hidden,
            text_features,
            text_features @ weights["output"] + weights["output_bias"],
        )


def split_into_chunks(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into overlapping chunks and return them with each text's chunk offsets.

    The last chunk is aligned to the end of its text. Texts shorter than a chunk are zero-padded.
    """
    padded = [text.ljust(CHUNK_SIZE, b"\0") for text in texts]
    sizes = np.array([len(text) for text in padded])
    counts = 1 - (CHUNK_SIZE - sizes) // CHUNK_STRIDE
    relative_starts = np.minimum(
        concat_ranges(0, counts) * CHUNK_STRIDE, np.repeat(sizes - CHUNK_SIZE, counts)
    )
    starts = np.repeat(sizes_to_offsets(sizes)[:-1], counts) + relative_starts
    data = np.frombuffer(b"".join(padded), np.uint8)
    batches = np.array_split(starts, 1 + len(starts) // REPEAT_MARKING_BATCH_SIZE)
    marked = [
        _mark_repeats(sliding_window_view(data, CHUNK_SIZE)[batch]) for batch in batches
    ]
    return np.concatenate(marked), sizes_to_offsets(counts)


def _mark_repeats(chunks: np.ndarray) -> np.ndarray:
    """Mark the last byte of each 8-gram also found up to ``MAX_REPEAT_DISTANCE`` bytes earlier."""
    ngrams = np.ndarray(
        (len(chunks), CHUNK_SIZE - 7), np.uint64, chunks, strides=(CHUNK_SIZE, 1)
    ).T.copy()
    is_repeat = np.zeros((CHUNK_SIZE, len(chunks)), bool)
    for distance in range(1, MAX_REPEAT_DISTANCE + 1):
        is_repeat[7 + distance :] |= ngrams[distance:] == ngrams[:-distance]
    return np.where(is_repeat.T & (chunks > 0), np.int16(REPEAT_SYMBOL), chunks)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
