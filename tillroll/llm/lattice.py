"""A unigram model over subword pieces, marginalised over all segmentations of a word.

A word's lattice has a node between adjacent bytes and an edge for every matching piece. The
forward pass sums the probabilities of all paths in log space; combined with the backward pass, it
gives the expected count of each piece (Kudo, "Subword Regularization", 2018).
"""

from collections.abc import Mapping
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from tillroll.llm.batches import flatten_bytes, sizes_to_offsets, concat_ranges

WORD_START = "\N{LOWER ONE EIGHTH BLOCK}"
# Offset used with Zipf's law to convert a merge rank into a frequency.
RANK_OFFSET = 10


class PieceModel(NamedTuple):
    """A trie of pieces and their natural log probabilities, with end-of-text as the last entry.

    The trie edge from node ``n`` on byte ``b`` has the key ``256 * n + b``, and the edge at index
    ``i`` leads to node ``i + 1``. A space in a piece marks the start of a word.
    """

    edges: np.ndarray
    piece_at_node: np.ndarray
    log_weights: np.ndarray

    @classmethod
    def from_scores(cls, scores: Mapping[bytes, float]) -> "PieceModel":
        """Build a model from the pieces' log scores, normalised so the probabilities sum to one.

        Missing single-byte pieces and end-of-text get the lowest score, so every text has a
        non-zero probability.
        """
        min_score = min(scores.values(), default=0.0)
        scores = {bytes([byte]): min_score for byte in range(256)} | dict(scores)
        edges, nodes = {}, []
        for piece in scores:
            node = 0
            for byte in piece:
                node = edges.setdefault(256 * node + byte, len(edges) + 1)
            nodes.append(node)
        piece_at_node = np.full(len(edges) + 1, -1)
        piece_at_node[nodes] = np.arange(len(nodes))
        weights = np.array([*scores.values(), min_score])
        return cls(
            np.array(list(edges)), piece_at_node, weights - np.logaddexp.reduce(weights)
        )

    @classmethod
    def from_sentencepiece(cls, path: str) -> "PieceModel":
        """Load the pieces from a SentencePiece file. Its scores are log probabilities for a unigram
        model and negated merge ranks for a BPE model."""
        processor = SentencePieceProcessor(model_file=path)
        special_checks = (processor.is_control, processor.is_unknown, processor.is_byte)
        scores = {
            piece.replace(WORD_START, " ").encode(): processor.get_score(piece_id)
            for piece_id, piece in enumerate(
                map(processor.id_to_piece, range(len(processor)))
            )
            if WORD_START not in piece[1:]
            and not any(check(piece_id) for check in special_checks)
        }
        if all(score.is_integer() for score in scores.values()):
            ranked = sorted(scores, key=scores.get, reverse=True)
            scores = dict(zip(ranked, -np.log(RANK_OFFSET + np.arange(len(ranked)))))
        return cls.from_scores(scores)

    @property
    def end_weight(self) -> float:
        return float(self.log_weights[-1])

    def adapted(self, counts: np.ndarray, prior_count: float) -> "PieceModel":
        """Return a model reweighted by ``counts``, smoothed with ``prior_count`` pseudocounts
        distributed according to the current probabilities."""
        smoothed = counts + prior_count * np.exp(self.log_weights)
        return self._replace(log_weights=np.log(smoothed / smoothed.sum()))

    def log_probabilities(self, words: pa.Array) -> np.ndarray:
        """Return each word's natural log probability, marginalised over all its segmentations."""
        lattice = _Lattice(self, words)
        return lattice.forward()[lattice.last_nodes]

    def expected_counts(self, words: pa.Array, counts: np.ndarray) -> np.ndarray:
        """Return the expected count of each piece, given that each word occurs ``counts`` times."""
        lattice = _Lattice(self, words)
        forward = lattice.forward()
        backward = lattice.backward(np.log(counts) - forward[lattice.last_nodes])
        edge_counts = np.exp(
            forward[lattice.starts] + lattice.weights + backward[lattice.ends]
        )
        return np.bincount(lattice.pieces, edge_counts, len(self.log_weights))


class _Lattice:
    """The lattices of a batch of words, with edges sorted by start offset within their word."""

    def __init__(self, model: PieceModel, words: pa.Array):
        # A word's trailing space is its last node, and no piece can span it.
        padded = pc.binary_join_element_wise(b" ", words.cast(pa.binary()), b" ", b"")
        data, offsets = flatten_bytes(padded)
        self.nodes = len(data)
        self.first_nodes = offsets[:-1]
        self.last_nodes = offsets[1:] - 1
        trie, matches = pd.Index(model.edges), []
        starts = ends = np.delete(np.arange(len(data)), self.last_nodes)
        trie_nodes = np.zeros_like(starts)
        while len(starts):
            trie_nodes = trie.get_indexer(256 * trie_nodes + data[ends]) + 1
            active = np.flatnonzero(trie_nodes)
            starts = starts[active]
            ends = ends[active] + 1
            trie_nodes = trie_nodes[active]
            pieces = model.piece_at_node[trie_nodes]
            terminal = np.flatnonzero(pieces >= 0)
            matches.append((starts[terminal], ends[terminal], pieces[terminal]))
        starts, ends, pieces = map(np.concatenate, zip(*matches))
        depths = concat_ranges(0, np.diff(offsets))
        depths = depths.astype(np.min_scalar_type(depths.max()))[starts]
        order = np.argsort(depths, kind="stable")
        self.starts = starts[order]
        self.ends = ends[order]
        self.pieces = pieces[order]
        self.weights = model.log_weights[self.pieces]
        self.depth_offsets = sizes_to_offsets(np.bincount(depths))

    def forward(self) -> np.ndarray:
        """Return the log probability of all paths from the word's start to each node."""
        log_alpha = np.full(self.nodes, -np.inf)
        log_alpha[self.first_nodes] = 0
        for start, stop in pairwise(self.depth_offsets):
            ends = self.ends[start:stop]
            incoming = log_alpha[self.starts[start:stop]] + self.weights[start:stop]
            log_alpha[ends] = np.logaddexp(log_alpha[ends], incoming)
        return log_alpha

    def backward(self, final_log_weights: np.ndarray) -> np.ndarray:
        """Return the log probability of all paths from each node to its word's last node, which is
        initialised from ``final_log_weights``."""
        log_beta = np.full(self.nodes, -np.inf)
        log_beta[self.last_nodes] = final_log_weights
        for stop, start in pairwise(self.depth_offsets[::-1]):
            outgoing = log_beta[self.ends[start:stop]] + self.weights[start:stop]
            np.logaddexp.at(log_beta, self.starts[start:stop], outgoing)
        return log_beta
