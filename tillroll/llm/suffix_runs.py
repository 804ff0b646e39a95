"""Sorted suffix runs, with front coding for the shuffle and a loser tree for the k-way merge.

A run stores each suffix's longest common prefix (LCP) length with its predecessor. This reduces
shuffle size and lets the merge order most suffixes without comparing bytes (Bingmann, Sanders and
Schimek, "Communication-Efficient String Sorting", 2020).
"""

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import zstandard

from tillroll.llm.batches import sizes_to_offsets

LOCATION_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("text_hash", "<i4"), ("position", "<i4")]
)
_ENTRY_DTYPE = np.dtype(
    [("shared", "<u2"), ("tail", "<u2"), ("lead", "<u2"), ("place", LOCATION_DTYPE)]
)
_STRINGS_PER_STEP = 4096
_EXHAUSTED = -1


class Suffixes(NamedTuple):
    """A batch of truncated suffixes with their preceding bytes and start locations."""

    texts: list[bytes]
    leads: list[bytes]
    places: np.ndarray

    def take(self, rows: np.ndarray) -> "Suffixes":
        indices = rows.tolist()
        texts, leads = (
            [column[row] for row in indices] for column in (self.texts, self.leads)
        )
        return Suffixes(texts, leads, self.places[rows])


class Run(NamedTuple):
    """Suffixes in ascending order, with the LCP length of each suffix and its predecessor."""

    suffixes: Suffixes
    shared: np.ndarray

    def between(self, start: int, stop: int) -> "Run":
        lcps = np.append(0, self.shared[start + 1 : stop])
        return Run(Suffixes(*(column[start:stop] for column in self.suffixes)), lcps)

    def encode(self) -> bytes:
        """Serialise the run with front coding and Zstandard compression."""
        texts, leads, locations = self.suffixes
        tails = [text[lcp:] for text, lcp in zip(texts, self.shared.tolist())]
        entries = np.empty(len(texts), _ENTRY_DTYPE)
        entries["shared"], entries["tail"] = self.shared, string_lengths(tails)
        entries["lead"], entries["place"] = string_lengths(leads), locations
        # Byte-shuffle the entries: integers compress best when grouped by byte position.
        metadata = zstandard.compress(
            entries.view(np.uint8).reshape(len(texts), -1).T.tobytes(), 1
        )
        strings = zstandard.compress(b"".join(tails + leads), 1)
        return len(metadata).to_bytes(4, "little") + metadata + strings

    @classmethod
    def decode(cls, encoded: bytes) -> "Run":
        metadata_end = 4 + int.from_bytes(encoded[:4], "little")
        metadata = np.frombuffer(
            zstandard.decompress(encoded[4:metadata_end]), np.uint8
        )
        entries = np.frombuffer(
            metadata.reshape(_ENTRY_DTYPE.itemsize, -1).T.tobytes(), _ENTRY_DTYPE
        )
        strings = zstandard.decompress(encoded[metadata_end:])
        offsets = sizes_to_offsets(
            np.concatenate([entries["tail"], entries["lead"]])
        ).tolist()
        parts = [strings[start:end] for start, end in pairwise(offsets)]
        texts, text = [], b""
        for lcp, tail in zip(entries["shared"].tolist(), parts):
            text = text[:lcp] + tail
            texts.append(text)
        return cls(
            Suffixes(texts, parts[len(texts) :], entries["place"]), entries["shared"]
        )


def string_lengths(strings: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(len, strings), np.int64, len(strings))


def argsort_strings(strings: Sequence[bytes]) -> np.ndarray:
    return np.array(sorted(range(len(strings)), key=strings.__getitem__), np.int64)


def common_prefix_lengths(strings: Sequence[bytes]) -> np.ndarray:
    """Return the LCP length in bytes of each string and its predecessor."""
    lengths = string_lengths(strings)
    lcps = np.zeros(len(strings), np.int64)
    width = int(lengths.max(initial=0)) + 1
    for start in range(1, len(strings), _STRINGS_PER_STEP):
        padded = np.array(strings[start - 1 : start + _STRINGS_PER_STEP], f"S{width}")
        byte_matrix = padded.view(np.uint8).reshape(-1, width)
        mismatches = byte_matrix[1:] != byte_matrix[:-1]
        mismatches[:, -1] = True
        lcps[start : start + len(mismatches)] = mismatches.argmax(axis=1)
    return np.minimum(lcps, np.minimum(lengths, np.roll(lengths, 1)))


def merge_runs(runs: Sequence[Run]) -> Run:
    """Merge sorted runs using an LCP-aware loser tree.

    Each node stores the loser of its comparison and that loser's LCP with the winner. When a run's
    next suffix moves up the tree, its LCP and those of all losers on its path are relative to the
    last emitted suffix, so the suffix with the longer LCP sorts first. Bytes are compared only on
    a tie, starting after the known common prefix.
    """
    num_leaves = 1 << (len(runs) - 1).bit_length()
    texts = []
    leads = []
    lcps = []
    parents = []
    heads = []
    locations = []
    for leaf in range(num_leaves):
        heads.append(len(texts))
        if leaf < len(runs):
            texts += runs[leaf].suffixes.texts
            leads += runs[leaf].suffixes.leads
            lcps += runs[leaf].shared.tolist()
            locations.append(runs[leaf].suffixes.places)
        # End each run with a sentinel whose negative LCP loses every comparison.
        texts.append(b"")
        leads.append(b"")
        lcps.append(_EXHAUSTED)
        locations.append(np.zeros(1, LOCATION_DTYPE))
        parents += [(num_leaves + leaf) >> 1] * (len(texts) - heads[-1])

    losers = [None] * num_leaves
    loser_lcps = [0] * num_leaves
    order, merged_lcps = [], []
    while True:
        candidate = heads.pop() if heads else order[-1] + 1
        lcp, node = lcps[candidate], parents[candidate]
        while node:
            stored = losers[node]
            stored_lcp = loser_lcps[node]
            if stored is None:
                losers[node], loser_lcps[node] = candidate, lcp
                break
            if stored_lcp > lcp:
                losers[node], loser_lcps[node] = candidate, lcp
                candidate, lcp = stored, stored_lcp
            elif stored_lcp == lcp != _EXHAUSTED:
                loser_lcps[node], stored_wins = _compare(
                    texts[candidate], texts[stored], lcp
                )
                if stored_wins:
                    losers[node], candidate = candidate, stored
            node >>= 1
        else:
            if lcp == _EXHAUSTED:
                all_suffixes = Suffixes(texts, leads, np.concatenate(locations))
                return Run(
                    all_suffixes.take(np.array(order, np.int64)), np.array(merged_lcps)
                )
            order.append(candidate)
            merged_lcps.append(lcp)


def _compare(one: bytes, other: bytes, known: int) -> tuple[int, bool]:
    """Return the LCP length and whether ``other < one``, given the first ``known`` bytes match."""
    end = min(len(one), len(other))
    if known < end and one[known] == other[known]:
        diff_bits = int.from_bytes(one[known:end]) ^ int.from_bytes(other[known:end])
        known = end - (diff_bits.bit_length() + 7 >> 3)
    return known, other[known] < one[known] if known < end else len(other) < len(one)
