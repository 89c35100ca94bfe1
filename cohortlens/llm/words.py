"""Hash the words in a batch of texts inside a task. Words are split on ASCII whitespace."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def hash_words(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hash and source row index of each word."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten().cast(pa.binary()).dictionary_encode()
    vocabulary = words.dictionary.to_numpy(zero_copy_only=False)
    vocab_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    hashes = vocab_hashes[words.indices.to_numpy()]
    is_nonempty = hashes != np.uint64(xxhash.xxh3_64_intdigest(b""))
    return (
        hashes[is_nonempty],
        pc.list_parent_indices(word_lists).to_numpy()[is_nonempty],
    )


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's start and end byte offsets in ``data``, aligned with ``hash_words``."""
    is_word_byte = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
    continues_word[offsets] = False
    return (
        np.flatnonzero(is_word_byte & ~continues_word[:-1]),
        np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1,
    )


def mix_hashes(state: np.ndarray, values: np.ndarray) -> None:
    """Mix ``values`` into the hash ``state`` in place."""
    state += values
    state *= GOLDEN_RATIO
    state ^= state >> np.uint64(32)
