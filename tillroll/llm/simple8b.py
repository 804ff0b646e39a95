"""Simple-8b encoding: pack as many integers as fit into each 64-bit word (Anh and Moffat, 2010).

A word's top four bits are its selector, which sets the number of slots in the 60-bit payload. The
first value occupies the lowest bits. A value too wide for 60 bits is replaced by the all-ones
escape marker and stored in full in a separate array. Each block of ``BLOCK_SIZE`` values starts a
new word and has its offsets recorded, so blocks can be decoded independently.
"""

from typing import NamedTuple

import numpy as np

from tillroll.llm.batches import sizes_to_offsets

# Slots per word and bits per slot, indexed by selector. Zero-width slots encode zeros.
SLOTS = (240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1)
BITS = (0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)
PAYLOAD_BITS = 60
ESCAPE_VALUE = (1 << PAYLOAD_BITS) - 1
BLOCK_SIZE = 1024
BLOCKS_PER_STEP = 512

_SLOTS = np.array(SLOTS)


class PackedValues(NamedTuple):
    """Encoded values, with offsets delimiting each block's words and escaped values."""

    word_offsets: np.ndarray
    escape_offsets: np.ndarray
    words: np.ndarray
    escapes: np.ndarray


def pack(values: np.ndarray) -> PackedValues:
    """Encode unsigned integers, filling each word greedily."""
    step = BLOCKS_PER_STEP * BLOCK_SIZE
    chunks = [
        _pack_blocks(values[i : i + step]) for i in range(0, max(len(values), 1), step)
    ]
    words, words_per_block = map(np.concatenate, zip(*chunks))
    escape_indices = np.flatnonzero(values >= ESCAPE_VALUE)
    escape_offsets = escape_indices.searchsorted(
        np.arange(0, len(values) + BLOCK_SIZE, BLOCK_SIZE)
    )
    escapes = values[escape_indices].astype(np.uint64)
    return PackedValues(
        sizes_to_offsets(words_per_block), escape_offsets, words, escapes
    )


def unpack(packed: PackedValues, start: int, stop: int) -> np.ndarray:
    """Return the values at ``[start, stop)``, decoding only the blocks that contain them."""
    start_block = start // BLOCK_SIZE
    stop_block = -(-stop // BLOCK_SIZE)
    words = packed.words[
        packed.word_offsets[start_block] : packed.word_offsets[stop_block]
    ]
    selectors = (words >> PAYLOAD_BITS).astype(np.uint8)
    value_offsets = sizes_to_offsets(_SLOTS[selectors])
    values = np.zeros(value_offsets[-1], np.uint64)
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        bits = BITS[selector]
        positions = value_offsets[word_indices]
        selected_words = words[word_indices]
        for slot in range(SLOTS[selector] if bits else 0):
            values[slot:][positions] = (selected_words >> slot * bits) & (
                (1 << bits) - 1
            )
    escapes = packed.escapes[
        packed.escape_offsets[start_block] : packed.escape_offsets[stop_block]
    ]
    if len(escapes):
        values[values == ESCAPE_VALUE] = escapes
    return values[start - start_block * BLOCK_SIZE : stop - start_block * BLOCK_SIZE]


def _pack_blocks(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode consecutive blocks, returning the words and the word count per block."""
    values = np.minimum(values.astype(np.uint64), ESCAPE_VALUE)
    best_selectors = _greedy_selectors(values)
    starts = _word_starts(best_selectors)
    selectors = best_selectors[starts]
    words = selectors.astype(np.uint64) << PAYLOAD_BITS
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        positions = starts[word_indices]
        selected_words = words[word_indices]
        for slot in range(SLOTS[selector] if BITS[selector] else 0):
            selected_words |= values[slot:][positions] << slot * BITS[selector]
        words[word_indices] = selected_words
    return words, np.bincount(starts // BLOCK_SIZE)


def _greedy_selectors(values: np.ndarray) -> np.ndarray:
    """For each start position, choose the selector that packs the most values within the block."""
    num_values = len(values)
    remaining_in_block = np.resize(
        np.arange(BLOCK_SIZE, 0, -1, dtype=np.int16), num_values
    )
    best_selectors = np.full(num_values, len(SLOTS) - 1, np.uint8)
    clipped = np.minimum(values, 1 << 30).astype(np.uint32)
    window_or, prev_slots = clipped.copy(), 1
    for slots, bits in zip(SLOTS[-2::-1], BITS[-2::-1]):
        num_windows = num_values - slots + 1
        if num_windows <= 0:
            break
        for slot in range(prev_slots, slots):
            window_or[:num_windows] |= clipped[slot : slot + num_windows]
        fits = (window_or[:num_windows] < 1 << bits) & (
            remaining_in_block[:num_windows] >= slots
        )
        if not fits.any():
            break
        # Values that fit one selector also fit every selector with fewer slots.
        best_selectors[:num_windows] -= fits
        prev_slots = slots
    return best_selectors


def _word_starts(best_selectors: np.ndarray) -> np.ndarray:
    """Find each word's start position by following the greedy selectors in all blocks at once."""
    is_word_start = np.zeros(len(best_selectors), bool)
    positions = np.arange(0, len(best_selectors), BLOCK_SIZE)
    while len(positions):
        is_word_start[positions] = True
        positions = positions + _SLOTS[best_selectors[positions]]
        positions = positions[
            (positions % BLOCK_SIZE != 0) & (positions < len(best_selectors))
        ]
    return np.flatnonzero(is_word_start)
