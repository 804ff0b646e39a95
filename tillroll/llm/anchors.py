"""Minimizer-based suffix sampling and detection of repeated windows in sorted suffixes.

A window is any ``length`` consecutive bytes of a text. Its anchor is its minimizer: of its first
``reach`` positions, the one whose k-gram (``core`` bytes) has the lowest hash. The anchor depends
only on the window's bytes, so identical windows have anchors at the same offset, and adjacent
windows usually share one. Only suffixes at anchors are sorted, about one in 85 for 200 bytes.

A suffix's ``text`` extends to the end of the last window with that anchor, and its ``lead`` (left
context) extends back to the start of the first. It therefore represents the windows that start
``length - len(text)`` to ``len(lead)`` bytes before the anchor, and contains all their bytes.
Hashes are only used to sample and partition suffixes; windows are compared by their bytes.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd

from tillroll.llm.suffix_runs import (
    Run,
    Suffixes,
    string_lengths,
    common_prefix_lengths,
    argsort_strings,
)

_WINDOWS_PER_STEP = 1 << 16


class Anchoring(NamedTuple):
    """The window length and the number of leading positions that are anchor candidates."""

    length: int
    reach: int

    @classmethod
    def for_length(cls, length: int) -> "Anchoring":
        """Create an anchoring whose core is the largest power of two up to a sixth of a window."""
        if not 0 < length < 1 << 16:
            raise ValueError("a window must have from 1 to 65535 bytes")
        core_length = 1 << max(length // 6, 1).bit_length() - 1
        return cls(length, length - core_length + 1)

    @property
    def core(self) -> int:
        """The minimum common prefix length for two suffixes to have a matching window."""
        return self.length - self.reach + 1

    def halved(self) -> "Anchoring":
        return self._replace(reach=(self.reach + 1) // 2)


class Spans(NamedTuple):
    """Byte spans, each relative to the position of a suffix."""

    places: np.ndarray
    before: np.ndarray
    after: np.ndarray


def choose_anchors(
    data: np.ndarray, offsets: np.ndarray, windows: range, anchoring: Anchoring
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Select anchors for the windows starting at the given positions, and return each anchor's
    text index, lead start, position and end."""
    batch_starts = range(windows.start, windows.stop, _WINDOWS_PER_STEP)
    anchors = np.empty(len(windows), np.int32)
    for start in batch_starts:
        stop = min(start + _WINDOWS_PER_STEP, windows.stop)
        minimizers = _find_minimizers(
            data[start : stop + anchoring.length - 1], anchoring
        )
        anchors[start - windows.start : stop - windows.start] = minimizers + start
    boundaries = np.concatenate(
        [offsets, offsets - anchoring.length + 1, [windows.stop]]
    )
    anchor_changes = np.flatnonzero(anchors[1:] != anchors[:-1]) + windows.start + 1
    split_points = np.union1d(
        anchor_changes, boundaries.clip(windows.start, windows.stop)
    )
    starts = split_points[:-1]
    ends = split_points[1:] + anchoring.length - 1
    text_indices = offsets.searchsorted(starts, "right") - 1
    valid = ends <= offsets[text_indices + 1]
    return (
        text_indices[valid],
        starts[valid],
        anchors[starts[valid] - windows.start],
        ends[valid],
    )


def deduplicate_suffixes(suffixes: Suffixes) -> tuple[Suffixes, Spans]:
    """Return the distinct suffixes and the full span of every suffix that has a duplicate."""
    first_seen: dict[tuple[bytes, bytes], int] = {}
    rows = range(len(suffixes.texts))
    first_rows = map(first_seen.setdefault, zip(suffixes.texts, suffixes.leads), rows)
    canonical_rows = np.fromiter(first_rows, np.int64, len(rows))
    counts = np.bincount(canonical_rows, minlength=len(rows))
    duplicates = suffixes.take(np.flatnonzero(counts[canonical_rows] > 1))
    spans = Spans(
        duplicates.places,
        string_lengths(duplicates.leads),
        string_lengths(duplicates.texts),
    )
    return suffixes.take(np.flatnonzero(counts)), spans


def halve_anchor_reach(suffixes: Suffixes, anchoring: Anchoring) -> Suffixes:
    """Re-anchor the same windows for ``anchoring.halved()``, whose longer core is more selective.

    For windows starting at least half the reach before their anchor, it shifts back by that half.
    """
    half_reach = anchoring.halved().reach
    texts, leads, rows, shifts = [], [], [], []
    for row, (text, lead) in enumerate(zip(suffixes.texts, suffixes.leads)):
        if len(text) > anchoring.length - half_reach:
            texts.append(text)
            leads.append(lead[max(len(lead) - half_reach + 1, 0) :])
            rows.append(row)
            shifts.append(0)
        if len(lead) >= half_reach:
            texts.append(lead[-half_reach:] + text[: anchoring.length - half_reach])
            leads.append(lead[:-half_reach])
            rows.append(row)
            shifts.append(half_reach)
    locations = suffixes.places[rows]
    locations["position"] -= np.array(shifts, np.int32)
    return Suffixes(texts, leads, locations)


def find_repeated_spans(run: Run, anchoring: Anchoring) -> Spans:
    """For each suffix in a sorted run, return the span of windows shared with another suffix.

    Two windows starting ``offset`` bytes before their anchors match if the suffixes share their
    first ``length - offset`` bytes and the leads their last ``offset``. In sorted order, each
    condition holds within ranges where the longest common prefix (LCP) is at least that long.
    """
    shares_core = run.shared >= anchoring.core
    rows = np.flatnonzero(shares_core | np.append(shares_core[1:], False))
    suffixes = run.suffixes.take(rows)
    text_lcp = run.shared[rows]
    min_offsets = anchoring.length - string_lengths(suffixes.texts)
    max_offsets = string_lengths(suffixes.leads)
    reversed_leads = [lead[::-1] for lead in suffixes.leads]
    lead_order = argsort_strings(reversed_leads)
    lead_lcp = common_prefix_lengths(
        [reversed_leads[row] for row in lead_order.tolist()]
    )
    lead_ranks = np.argsort(lead_order)

    before, after = np.zeros((2, len(rows)), np.int64)
    for offset in range(anchoring.reach):
        active = np.flatnonzero((min_offsets <= offset) & (offset <= max_offsets))
        text_class = np.cumsum(text_lcp < anchoring.length - offset)[active]
        lead_class = np.cumsum(lead_lcp < offset)[lead_ranks[active]]
        repeated = active[
            pd.Index(text_class * (len(rows) + 1) + lead_class).duplicated(keep=False)
        ]
        before[repeated] = offset
        after[repeated] = np.maximum(after[repeated], anchoring.length - offset)
    has_repeat = after > 0
    return Spans(suffixes.places[has_repeat], before[has_repeat], after[has_repeat])


def _find_minimizers(data: np.ndarray, anchoring: Anchoring) -> np.ndarray:
    """Return the position of the leftmost k-gram with the lowest hash in each window."""
    hashes, width = data.astype(np.uint32) + 1, 1
    while width < anchoring.core:
        hashes = (
            hashes[:-width] * np.uint32(0x9E3779B1 + 0x1E3778 * width) + hashes[width:]
        )
        width *= 2
    hashes *= np.uint32(0x85EBCA6B)
    minima = hashes.astype(np.int64) << 31 | np.arange(len(hashes))
    width = 1
    while width < anchoring.reach:
        step = min(width, anchoring.reach - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    return minima & 0x7FFFFFFF
