"""Word shingle sets, their MinHash sketches, and pairwise comparison in bounded batches."""

from fractions import Fraction

import numpy as np
import pandas as pd
from xxhash import xxh3_64_intdigest

from tillroll.llm.batches import group_offsets

SKETCH_SIZE = 128
_SHINGLES_PER_STEP = 512
# Shingles in more sets than this are counted by matrix multiplication, the rest pairwise.
_RARE_SHINGLE_THRESHOLD = 24
_COLUMNS_PER_STEP = 1024
_MINHASH_MULTIPLIERS = np.array(
    [[xxh3_64_intdigest(b"", seed) | 1] for seed in range(SKETCH_SIZE)], np.uint64
)


def shingle_set(text: bytes, shingle_words: int) -> np.ndarray:
    """Return sorted, distinct 64-bit shingle hashes; a text with too few words is one shingle."""
    words = text.lower().split()
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(shingle_words, len(words))
    shingles = hashes[: len(words) - width + 1].copy()
    for offset in range(1, width):
        shingles *= np.uint64(0x9E3779B97F4A7C15)
        shingles += hashes[offset : offset + len(shingles)]
    shingles.sort()
    return shingles[group_offsets(shingles)[:-1]]


def jaccard_similarity(left: bytes, right: bytes | None) -> Fraction:
    """Return the Jaccard similarity of two serialised hash sets, treating null as empty."""
    hashes = np.frombuffer(left + (right or b""), np.uint64)
    union_size = len(group_offsets(np.sort(hashes))) - 1
    return Fraction(len(hashes) - union_size, union_size)


def minhash_signature(shingles: np.ndarray) -> np.ndarray:
    """Return the minimum shingle hash under each random permutation. Two signatures match at any
    given position with probability equal to the Jaccard similarity of their sets."""
    signature = np.full(SKETCH_SIZE, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), _SHINGLES_PER_STEP):
        permuted = _MINHASH_MULTIPLIERS * shingles[start : start + _SHINGLES_PER_STEP]
        np.minimum(signature, permuted.min(axis=1), out=signature)
    return signature


def cluster_by_sketch(
    buckets: np.ndarray, sketches: np.ndarray, min_matches: int
) -> np.ndarray:
    """Map each row to the first row of its connected component. Rows must be sorted by bucket, and
    are linked within a bucket if their sketches match in at least ``min_matches`` positions.
    """
    roots = np.arange(len(buckets))
    offsets = group_offsets(buckets)
    remaining_in_bucket = np.repeat(offsets[1:], np.diff(offsets)) - roots - 1
    rows = roots.copy()
    for distance in range(1, remaining_in_bucket.max(initial=0) + 1):
        rows = rows[remaining_in_bucket[rows] >= distance]
        candidates = rows[roots[rows] != roots[rows + distance]]
        match_bits = (sketches[candidates] == sketches[candidates + distance]).view(
            np.uint64
        )
        matched_rows = candidates[
            np.bitwise_count(match_bits).sum(axis=1) >= min_matches
        ]
        merge_groups(roots, matched_rows, matched_rows + distance)
    return roots


def merge_groups(
    roots: np.ndarray, left_rows: np.ndarray, right_rows: np.ndarray
) -> None:
    """Union the groups of each row pair in place; ``roots`` maps rows to their group's first row."""
    while len(left_rows):
        left_roots = roots[left_rows]
        right_roots = roots[right_rows]
        np.minimum.at(
            roots,
            np.maximum(left_roots, right_roots),
            np.minimum(left_roots, right_roots),
        )
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
        unmerged = roots[left_rows] != roots[right_rows]
        left_rows = left_rows[unmerged]
        right_rows = right_rows[unmerged]


def find_exact_links(
    shingles: np.ndarray, sizes: np.ndarray, num_left: int, threshold: Fraction
) -> np.ndarray:
    """Return a boolean matrix of the set pairs with Jaccard similarity of at least ``threshold``.

    ``shingles`` holds the concatenated sets. Rows are the first ``num_left`` sets and columns the
    rest. If none remain, this is a self-join and each pair is marked once, above the diagonal.
    """
    right_start = num_left % len(sizes)
    overlap = _count_shared_shingles(shingles, sizes, num_left, right_start)
    min_overlap = sizes[:num_left, None] + sizes[right_start:]
    min_overlap *= threshold.numerator
    overlap *= threshold.numerator + threshold.denominator
    return overlap >= min_overlap if right_start else np.triu(overlap >= min_overlap, 1)


def _count_shared_shingles(
    shingles: np.ndarray, sizes: np.ndarray, num_left: int, right_start: int
) -> np.ndarray:
    overlap = np.zeros((num_left, len(sizes) - right_start), np.int64)
    set_ids = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    shingle_ids, _ = pd.factorize(shingles)
    doc_freqs = np.bincount(shingle_ids)

    rare = np.flatnonzero(
        ((doc_freqs > 1) & (doc_freqs <= _RARE_SHINGLE_THRESHOLD))[shingle_ids]
    )
    rare = rare[np.argsort(shingle_ids[rare], kind="stable")]
    rare_shingle_ids = shingle_ids[rare]
    rare_set_ids = set_ids[rare]
    for distance in range(1, min(doc_freqs.max(), _RARE_SHINGLE_THRESHOLD)):
        matches = np.flatnonzero(
            rare_shingle_ids[distance:] == rare_shingle_ids[:-distance]
        )
        rows = rare_set_ids[matches]
        columns = rare_set_ids[matches + distance] - right_start
        flat_indices = (rows * overlap.shape[1] + columns)[
            (rows < num_left) & (columns >= 0)
        ]
        np.add.at(overlap.ravel(), flat_indices, 1)

    frequent = np.flatnonzero((doc_freqs > _RARE_SHINGLE_THRESHOLD)[shingle_ids])
    column_ids = (np.cumsum(doc_freqs > _RARE_SHINGLE_THRESHOLD) - 1)[
        shingle_ids[frequent]
    ]
    for start in range(0, column_ids.max(initial=-1) + 1, _COLUMNS_PER_STEP):
        chunk = np.flatnonzero(
            (column_ids >= start) & (column_ids < start + _COLUMNS_PER_STEP)
        )
        incidence = np.zeros(
            (len(sizes), column_ids[chunk].max() - start + 1), np.float32
        )
        incidence[set_ids[frequent[chunk]], column_ids[chunk] - start] = 1
        overlap += (incidence[:num_left] @ incidence[right_start:].T).astype(np.int32)
    return overlap
