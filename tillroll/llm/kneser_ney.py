"""Character-level interpolated Kneser-Ney models, stored as sorted arrays of hashes.

For a character ``c`` after the context ``h``, where ``h'`` is ``h`` without its first character:

    P(c | h) = (count(hc) - D) / count(h) + D * followers(h) / count(h) * P(c | h')

Lower orders use continuation counts: the number of distinct characters that precede an n-gram
(Chen and Goodman, 1998). An unseen context backs off to the unchanged lower-order probability.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view

from tillroll.llm.batches import sizes_to_offsets

# The lowest order backs off to a uniform distribution over all code points.
NUM_CODE_POINTS = 0x110000


class HashTable(NamedTuple):
    """Values keyed by sorted 64-bit hashes and looked up by binary search."""

    hashes: np.ndarray
    values: np.ndarray

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        indices = self.hashes.searchsorted(hashes).clip(max=len(self.hashes) - 1)
        return np.where(self.hashes[indices] == hashes, self.values[indices], default)


class NGrams:
    """Distinct n-grams, as rows of code points, with the hashes of their suffixes and contexts."""

    def __init__(self, code_points: np.ndarray):
        self.characters = code_points
        starts = range(code_points.shape[1] - 1, -1, -1)
        self.ends = [_distinct_hashes(code_points[:, start:]) for start in starts]
        self.contexts = [_distinct_hashes(code_points[:, start:-1]) for start in starts]


class CharacterModel(NamedTuple):
    """Discounted n-gram probabilities and context backoff weights, from lowest to highest order."""

    shares: list[HashTable]
    weights: list[HashTable]

    @classmethod
    def estimate(cls, ngrams: NGrams, counts: np.ndarray) -> "CharacterModel":
        """Estimate a model from the counts of the highest-order n-grams."""
        prob_tables, backoff_tables = [], []
        rows = np.arange(len(counts))
        for (hashes, ngram_ids), (contexts, context_ids) in zip(
            ngrams.ends[::-1], ngrams.contexts[::-1]
        ):
            counts = np.bincount(ngram_ids[rows], counts)
            rows = _representative_indices(ngram_ids, len(hashes))
            n1 = (counts == 1).sum() + 1
            n2 = (counts == 2).sum() + 1
            discount = n1 / (n1 + 2 * n2)
            totals = np.bincount(context_ids[rows], counts)
            followers = np.bincount(context_ids[rows])
            discounted_probs = (counts - discount) / totals[context_ids[rows]]
            prob_tables.append(HashTable(hashes, discounted_probs.astype(np.float32)))
            backoff_tables.append(
                HashTable(contexts, (discount * followers / totals).astype(np.float32))
            )
            counts = np.ones(len(rows))
        return cls(prob_tables[::-1], backoff_tables[::-1])

    def probabilities(self, ngrams: NGrams) -> np.ndarray:
        """Return the probability of each n-gram's last character given its context."""
        probs = np.full(len(ngrams.characters), 1 / NUM_CODE_POINTS)
        for order, (prob_table, backoff_table) in enumerate(
            zip(self.shares, self.weights)
        ):
            (hashes, ngram_ids), (contexts, context_ids) = (
                ngrams.ends[order],
                ngrams.contexts[order],
            )
            probs = (
                prob_table.get(hashes, 0)[ngram_ids]
                + backoff_table.get(contexts, 1)[context_ids] * probs
            )
        return probs


class NormalizedCharacters:
    """Lower-cased code points of a batch of texts, with ASCII digits and whitespace normalised.

    Each text is left-padded with spaces, so every character ends exactly one n-gram.
    """

    def __init__(self, texts: Sequence[bytes], order: int):
        lowercased = [text.decode(errors="replace").lower() for text in texts]
        self.order = order
        self.sizes = np.array([len(text) for text in lowercased], np.int64)
        self._offsets = sizes_to_offsets(self.sizes)
        joined = (" " * (order - 1)).join(["", *lowercased])
        self._points = np.maximum(
            np.frombuffer(joined.encode("utf-32-le"), np.uint32), ord(" ")
        )
        self._points[self._points - ord("0") < 10] = ord("0")

    def grams(self, start: int, stop: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct n-grams for a character range of the concatenated texts, along with
        each character's n-gram id and text index."""
        sizes = np.diff(self._offsets.clip(start, stop))
        text_indices = np.repeat(np.arange(len(sizes)), sizes)
        positions = (
            start + np.arange(len(text_indices)) + (self.order - 1) * text_indices
        )
        windows = sliding_window_view(self._points, self.order)[
            positions[0] : positions[-1] + 1
        ]
        positions -= positions[0]
        ngram_ids, hashes = pd.factorize(
            _hash_rows(windows)[positions], size_hint=1 << 16
        )
        return (
            windows[positions[_representative_indices(ngram_ids, len(hashes))]],
            ngram_ids,
            text_indices,
        )


def _hash_rows(code_points: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(code_points), np.uint64)
    for column in code_points.T:
        hashes += column
        hashes *= np.uint64(0x9E3779B97F4A7C15)
    return hashes


def _distinct_hashes(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(_hash_rows(code_points), return_inverse=True)


def _representative_indices(ids: np.ndarray, n_distinct: int) -> np.ndarray:
    """Return the row index of one occurrence of each distinct id."""
    rows = np.empty(n_distinct, np.int64)
    rows[ids] = np.arange(len(ids))
    return rows
