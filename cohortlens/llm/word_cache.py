"""Per-task token id cache that avoids re-tokenising repeated words.

Byte-level BPE encodes each match of its split pattern independently, and most matches in a corpus
are duplicates. Texts are split into words at positions where that pattern always starts a new
match, and only cache misses are sent to the encoder.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cohortlens.llm.arrays import binary_array, flatten_bytes, concat_lists

SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# UTF-8 lead bytes of all non-ASCII whitespace characters.
UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
SPACE, LINE_FEED, DELETE = 0x20, 0x0A, 0x7F
CACHE_BYTES = 24 << 20


class WordCache:
    """Caching wrapper for ``encode_words``, which maps strings to lists of 32-bit token ids."""

    def __init__(self, encode_words: Callable[[pa.StringArray], pa.ListArray]):
        self._encode_words = encode_words
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """Return the token ids of each text. ``texts`` must not contain nulls."""
        data, offsets = flatten_bytes(texts)
        boundaries = _find_word_boundaries(data, offsets)
        words = binary_array(data, boundaries).dictionary_encode()
        token_ids = self._ids_of(words.dictionary).take(words.indices)
        return concat_lists(token_ids, np.searchsorted(boundaries, offsets))

    def _ids_of(self, words: pa.BinaryArray) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > CACHE_BYTES:
            # Frequent words tend to appear early, so evict the newer half of the cache.
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[hits]] = hits
        if len(misses := np.flatnonzero(cache_indices < 0)):
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            new_words = words.take(misses)
            self._words = pa.concat_arrays([self._words, new_words])
            self._ids = pa.concat_arrays(
                [self._ids, self._encode_words(new_words.cast(pa.string()))]
            )
        return self._ids.take(cache_indices)


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the offsets of text boundaries and of whitespace guaranteed to start a match.

    A match always starts at a space or line feed after a visible ASCII character, and at a space
    before a visible character.
    """
    whitespace_offsets = 1 + np.flatnonzero(
        (data[1:-1] == SPACE) | (data[1:-1] == LINE_FEED)
    )
    prev_bytes = data[whitespace_offsets - 1]
    next_bytes = data[whitespace_offsets + 1]
    is_visible_lead_byte = np.arange(256) > SPACE
    is_visible_lead_byte[list(UNICODE_SPACE_LEAD_BYTES)] = False
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[whitespace_offsets] = (prev_bytes > SPACE) & (prev_bytes < DELETE) | (
        (data[whitespace_offsets] == SPACE) & is_visible_lead_byte[next_bytes]
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
