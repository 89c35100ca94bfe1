"""Vectorized byte-pair encoding (BPE) merges for a batch of pieces within a task.

Pieces of similar length form the rows of a padded matrix of token ids. Each iteration merges the
leftmost lowest-ranked pair in every row and shifts the following tokens left. Rows with no
remaining merges are removed from the matrix.
"""

import heapq
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cohortlens.llm.arrays import flatten_bytes, list_array, lengths_to_offsets
from cohortlens.llm.words import GOLDEN_RATIO

PADDING = -1
NO_MERGE = np.iinfo(np.int32).max
# Merging a row takes time quadratic in its width, so the rare longer pieces use a heap instead.
WIDTHS = (4, 6, 8, 12, 16, 24, 32, 64, 128, 256, 512)


class PairTable:
    """An open-addressing hash table mapping two token ids to the id of their concatenation."""

    VACANT = np.iinfo(np.int64).min

    def __init__(
        self, left_ids: np.ndarray, right_ids: np.ndarray, merged_ids: np.ndarray
    ):
        self._bits = max(4 * len(merged_ids), 2).bit_length()
        self._keys = np.full(1 << self._bits, self.VACANT)
        self._merged = np.full(1 << self._bits, NO_MERGE, np.int32)
        keys, slots = self._locate(left_ids, right_ids)
        while len(keys):
            is_vacant = self._keys[slots] == self.VACANT
            self._keys[slots[is_vacant]] = keys[is_vacant]
            is_inserted = self._keys[slots] == keys
            self._merged[slots[is_inserted]] = merged_ids[is_inserted]
            keys = keys[~is_inserted]
            merged_ids = merged_ids[~is_inserted]
            slots = self._after(slots[~is_inserted])

    def lookup(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return each pair's merged id, which is also its rank, or ``NO_MERGE`` if not found."""
        keys, slots = self._locate(left_ids.ravel(), right_ids.ravel())
        stored_keys = self._keys[slots]
        collisions = np.flatnonzero(
            (stored_keys != keys) & (stored_keys != self.VACANT)
        )
        while len(collisions):
            slots[collisions] = self._after(slots[collisions])
            stored_keys = self._keys[slots[collisions]]
            collisions = collisions[
                (stored_keys != keys[collisions]) & (stored_keys != self.VACANT)
            ]
        return self._merged[slots].reshape(left_ids.shape)

    def _locate(
        self, left_ids: np.ndarray, right_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = left_ids.astype(np.int64) << 32 | right_ids
        return keys, (
            keys.view(np.uint64) * GOLDEN_RATIO >> np.uint64(64 - self._bits)
        ).view(int)

    def _after(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & (len(self._keys) - 1)


class BpeMerger:
    """BPE encoder that uses token ranks as ids. ``ranks`` must contain every single-byte token."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._tokens = pa.array(list(ranks), pa.binary())
        self._ids = np.array(list(ranks.values()), np.int32)
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merge_rules = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        self._pairs = PairTable(*np.array(merge_rules, np.int32).reshape(-1, 3).T)

    def encode(self, pieces: pa.BinaryArray) -> pa.ListArray:
        """Encode non-empty pieces as token ids. Pieces found in the vocabulary are never split."""
        vocab_indices = pc.index_in(pieces, self._tokens).fill_null(-1).to_numpy()
        matched_rows = np.flatnonzero(vocab_indices >= 0)
        rows = [matched_rows]
        encoded = [
            list_array(
                self._ids[vocab_indices[matched_rows]], np.arange(len(matched_rows) + 1)
            )
        ]
        buckets = np.searchsorted(WIDTHS, pc.binary_length(pieces).to_numpy())
        for bucket in np.flatnonzero(np.bincount(buckets[vocab_indices < 0])):
            rows.append(np.flatnonzero((buckets == bucket) & (vocab_indices < 0)))
            merge_fn = (
                self._merge_matrix if bucket < len(WIDTHS) else self._merge_singly
            )
            encoded.append(merge_fn(pieces.take(rows[-1])))
        return pa.concat_arrays(encoded).take(np.argsort(np.concatenate(rows)))

    def _merge_matrix(self, pieces: pa.BinaryArray) -> pa.ListArray:
        data, offsets = flatten_bytes(pieces)
        lengths = np.diff(offsets)
        # The last column is always padding, so that every token has a right neighbour.
        ids = np.full((len(pieces), lengths.max() + 1), PADDING, np.int32)
        ids[np.arange(ids.shape[1]) < lengths[:, None]] = self._byte_ids[data]
        ranks = self._pairs.lookup(ids[:, :-1], ids[:, 1:])
        output_ids, source_rows = np.full_like(ids, PADDING), np.arange(len(ids))
        while len(ids):
            merge_pos = ranks.argmin(axis=1)
            merged_ids = ranks[np.arange(len(ids)), merge_pos]
            is_done = merged_ids == NO_MERGE
            output_ids[source_rows[is_done], : ids.shape[1]] = ids[is_done]
            ids, ranks, source_rows, merge_pos, merged_ids = (
                x[~is_done] for x in (ids, ranks, source_rows, merge_pos, merged_ids)
            )
            rows, ids, ranks = (
                np.arange(len(ids)),
                _delete_per_row(ids, merge_pos),
                _delete_per_row(ranks, merge_pos),
            )
            ids[rows, merge_pos] = merged_ids
            for left in (np.maximum(merge_pos - 1, 0), merge_pos):
                ranks[rows, left] = self._pairs.lookup(
                    ids[rows, left], ids[rows, left + 1]
                )
        is_token = output_ids != PADDING
        return list_array(
            output_ids[is_token], lengths_to_offsets(is_token.sum(axis=1))
        )

    def _merge_singly(self, pieces: pa.BinaryArray) -> pa.ListArray:
        ranks = dict(
            zip(self._tokens.to_numpy(zero_copy_only=False), self._ids.tolist())
        )
        return pa.array(
            [_merge_long(p, ranks) for p in pieces.to_pylist()], pa.list_(pa.int32())
        )


def _delete_per_row(matrix: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Return ``matrix`` with the element at ``columns[i]`` removed from each row ``i``."""
    prefix_mask = np.arange(matrix.shape[1] - 1) < columns[:, None]
    return np.where(prefix_mask, matrix[:, :-1], matrix[:, 1:])


def _merge_long(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode a long piece using a heap and a linked list of token start offsets.

    Applies the same merges in the same order as ``BpeMerger._merge_matrix``.
    """
    size = len(piece)
    next_start = list(range(1, size + 2))
    prev_start = list(range(-1, size))

    def get_heap_key(start: int) -> int | None:
        """Pack the pair's rank and offset into one integer, or return None if it cannot merge."""
        if start < 0 or next_start[start] >= size:
            return None
        rank = ranks.get(piece[start : next_start[next_start[start]]])
        return None if rank is None else rank * size + start

    heap = sorted(key for key in map(get_heap_key, range(size)) if key is not None)
    while heap:
        key = heapq.heappop(heap)
        if get_heap_key(start := key % size) == key:
            right_start = next_start[start]
            next_start[start], next_start[right_start] = (
                next_start[right_start],
                size + 1,
            )
            prev_start[next_start[start]] = start
            for key in (get_heap_key(prev_start[start]), get_heap_key(start)):
                if key is not None:
                    heapq.heappush(heap, key)
    return [
        ranks[piece[start:end]] for start, end in enumerate(next_start) if end <= size
    ]
