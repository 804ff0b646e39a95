"""Encode full texts as token ids, with a cache so each distinct word is tokenised only once."""

import json
import os
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tillroll.llm.batches import (
    to_binary_array,
    slice_by_bytes,
    flatten_bytes,
    sizes_to_offsets,
)

MAX_CACHE_BYTES = 24 << 20
BYTES_PER_CALL = 1 << 14
PIECES_PER_TEXT = 128


class TextEncoder:
    """Caching encoder that exactly matches ``Tokenizer.encode(text, add_special_tokens=False)``.

    A byte-level BPE token never extends from a non-whitespace character into whitespace. Texts are
    split at these boundaries, and the token ids of the pieces are cached up to ``MAX_CACHE_BYTES``.
    Uncached pieces are concatenated before encoding, because the tokenizer's per-text overhead
    exceeds the cost of encoding a word. Other tokenizer types receive the texts unsplit.
    """

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        self._may_cut = _splits_on_whitespace(config)
        self._may_join = self._may_cut and _has_one_char_per_byte(config)
        self._token_bytes = _token_bytes(self._tokenizer) if self._may_join else None
        self._known = pa.array([], pa.large_binary())
        self._known_ids = pa.array([], pa.large_list(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts, returning the concatenated token ids and per-text offsets."""
        data, text_starts = flatten_bytes(texts)
        is_boundary = (
            _find_whitespace_boundaries(data)
            if self._may_cut
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[text_starts] = True
        bounds = np.flatnonzero(is_boundary)
        pieces = to_binary_array(data, bounds).dictionary_encode()
        ids = self._ids_of(pieces.dictionary).take(pieces.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[bounds.searchsorted(text_starts)],
        )

    def _ids_of(self, distinct_pieces: pa.Array) -> pa.Array:
        # Hash the few incoming pieces and probe with the many cached ones to minimise memory use.
        piece_indices = (
            pc.index_in(self._known, distinct_pieces).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(piece_indices >= 0)
        cache_indices = np.full(len(distinct_pieces), -1)
        cache_indices[piece_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._known) + np.arange(len(misses))
        uncached = distinct_pieces.take(misses)
        encoded = (
            self._call_tokenizer(uncached[part])
            for part in slice_by_bytes(uncached, BYTES_PER_CALL)
        )
        all_pieces = pa.concat_arrays([self._known, uncached])
        all_ids = pa.concat_arrays([self._known_ids, *encoded])
        if all_pieces.nbytes + all_ids.nbytes <= MAX_CACHE_BYTES:
            self._known, self._known_ids = all_pieces, all_ids
        return all_ids.take(cache_indices)

    def _call_tokenizer(self, pieces: pa.Array) -> pa.Array:
        data, bounds = flatten_bytes(_decode_utf8(pieces))
        if self._may_join:
            # Concatenate pieces only where the result can be split again at the same boundary.
            is_text_boundary = ~_find_whitespace_boundaries(data)[bounds]
            is_text_boundary[::PIECES_PER_TEXT] = True
            values, _ = self._encode_between(data, bounds[is_text_boundary])
            offsets = sizes_to_offsets(self._token_bytes[values]).searchsorted(bounds)
        else:
            values, offsets = self._encode_between(data, bounds)
        return pa.LargeListArray.from_arrays(offsets, values)

    def _encode_between(
        self, data: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        content = data.tobytes()
        texts = [
            content[start:end].decode() for start, end in pairwise(bounds.tolist())
        ]
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = [encoding.ids for encoding in encodings]
        offsets = sizes_to_offsets(np.fromiter(map(len, ids), np.int64, len(ids)))
        return np.fromiter(chain.from_iterable(ids), np.uint32, offsets[-1]), offsets


def _decode_utf8(pieces: pa.Array) -> pa.Array:
    """Decode as UTF-8, substituting the replacement character for invalid bytes."""
    try:
        return pieces.cast(pa.large_string())
    except pa.ArrowInvalid:
        texts = [piece.decode(errors="replace") for piece in pieces.to_numpy(False)]
        return pa.array(texts, pa.large_string())


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray:
    """Return the byte length of each token in a byte-level vocabulary, indexed by token id."""
    sizes = {
        token_id: len(token) for token, token_id in tokenizer.get_vocab(False).items()
    }
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        sizes[token_id] = len(token.content)
    sizes_by_id = np.zeros(max(sizes) + 1, np.int32)
    sizes_by_id[list(sizes)] = list(sizes.values())
    return sizes_by_id


def _has_one_char_per_byte(definition: dict) -> bool:
    """Return whether a byte-level tokenizer's tokens have one character per input byte."""
    model = definition["model"]
    return (
        model.get("type") == "BPE"
        and not model.get("continuing_subword_prefix")
        and not model.get("end_of_word_suffix")
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        and all(
            not token["lstrip"] and token["content"].isascii()
            for token in definition.get("added_tokens", [])
        )
    )


def _splits_on_whitespace(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition["model"].get("dropout")
        and all(
            not token["rstrip"] and token["content"].split() == [token["content"]]
            for token in definition.get("added_tokens", [])
        )
    )


def _find_whitespace_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces and line feeds known to follow a non-whitespace character."""
    padded = np.concatenate([np.zeros(3, np.uint8), data, np.zeros(1, np.uint8)])
    current = padded[3:]
    prev1 = padded[2:-1]
    prev2 = padded[1:-2]
    prev3 = padded[:-3]
    # Non-ASCII UTF-8 whitespace is two bytes starting with 0xC2, or three starting with 0xE1-0xE3.
    follows_non_whitespace = (
        (prev1 > 0x20) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
    )
    return follows_non_whitespace & ((current == 0x20) | (current == 0x0A))
