"""Extract normalised text units for deduplication from a batch of texts inside a task.

Every line, or paragraph, is a unit. Whole-line matching misses passages copied into the middle of
a line, so selected word windows are units too. Selection depends only on content: out of every
``WINNOWING_WINDOW`` consecutive windows, the one with the smallest hash is kept (Schleimer et al.,
"Winnowing", 2003). All copies of a passage therefore select the same overlapping windows, which
cover nearly the whole passage.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from cohortlens.llm.arrays import run_start_mask, flatten_bytes
from cohortlens.llm.words import GOLDEN_RATIO, word_bounds, hash_words

WINDOW_WORDS = 16
WINNOWING_WINDOW = 15
# Minimum passage length guaranteed to contain a selected window.
PASSAGE_WORDS = WINDOW_WORDS + WINNOWING_WINDOW - 1
# Up to this many words adjacent to a frequently duplicated line may match by chance.
CHANCE_MATCH_WORDS = 4
UNICODE_SPACE_PATTERN = r"[^\P{Z} ]|\x85"


def extract_units(texts: pa.StringArray, min_line_breaks: int) -> dict[str, np.ndarray]:
    """Return each unit's ``row``, ``digest``, ``words``, and code point ``start`` and ``end``.

    Units are split where at least ``min_line_breaks`` line feeds separate two words. A line
    includes its line feed. If a window extends only a few words into another line, ``head`` or
    ``tail`` gives the length of that overlap in code points.
    """
    # Both steps preserve the code point count, so offsets remain valid for the original text.
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(texts), UNICODE_SPACE_PATTERN, " "
    )
    data, offsets = flatten_bytes(normalised)
    (hashes, rows), (word_starts, word_ends) = hash_words(normalised), word_bounds(
        data, offsets
    )

    line_bounds = np.union1d(np.flatnonzero(data == ord("\n")) + 1, offsets)
    line_ids = line_bounds.searchsorted(word_starts, "right") - 1
    line_first = np.flatnonzero(
        run_start_mask(rows) | (np.diff(line_ids, prepend=0) >= min_line_breaks)
    )
    line_last = np.append(line_first, len(hashes))[1:] - 1

    window_first = _winnow(hashes, rows)
    window_last = window_first + WINDOW_WORDS - 1
    next_line = line_ids.searchsorted(line_ids[window_first], "right")
    previous_line = line_ids.searchsorted(line_ids[window_last]) - 1
    trimmed_first = np.where(
        next_line - window_first <= CHANCE_MATCH_WORDS, next_line, window_first
    )
    trimmed_last = np.where(
        window_last - previous_line <= CHANCE_MATCH_WORDS, previous_line, window_last
    )

    first_words = np.r_[line_first, window_first]
    last_words = np.r_[line_last, window_last]
    line_starts = line_bounds[line_ids[line_first]]
    line_ends = line_bounds[line_ids[line_last] + 1]
    continuation_bytes = np.flatnonzero(data >> 6 == 0b10)
    text_starts = (offsets - continuation_bytes.searchsorted(offsets))[
        rows[first_words]
    ]

    def to_code_point_offsets(
        line_offsets: np.ndarray, window_offsets: np.ndarray
    ) -> np.ndarray:
        byte_offsets = np.r_[line_offsets, window_offsets]
        return (
            byte_offsets - continuation_bytes.searchsorted(byte_offsets) - text_starts
        ).astype(np.int32)

    start = to_code_point_offsets(line_starts, word_starts[window_first])
    end = to_code_point_offsets(line_ends, word_ends[window_last])
    return {
        "row": rows[first_words],
        # Invert window digests so a window equal to a whole line is not a duplicate of that line.
        "digest": np.r_[
            _compute_digests(hashes, line_first, line_last),
            ~_compute_digests(hashes, window_first, window_last),
        ],
        "words": (last_words - first_words + 1).astype(np.int32),
        "start": start,
        "end": end,
        "head": to_code_point_offsets(line_starts, word_starts[trimmed_first]) - start,
        "tail": end - to_code_point_offsets(line_ends, word_ends[trimmed_last]),
    }


def _compute_digests(
    hashes: np.ndarray, first_words: np.ndarray, last_words: np.ndarray
) -> np.ndarray:
    hash_view = memoryview(hashes)
    spans = (
        hash_view[first : last + 1]
        for first, last in zip(first_words.tolist(), last_words.tolist())
    )
    return np.fromiter(map(xxhash.xxh3_64_intdigest, spans), np.uint64).view(np.int64)


def _winnow(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Return the first word index of each selected window. Ties go to the leftmost window."""
    if len(hashes) < PASSAGE_WORDS:
        return np.empty(0, int)
    prefix_sums = np.cumsum(np.insert(hashes, 0, 0))
    window_hashes = (
        prefix_sums[WINDOW_WORDS:] - prefix_sums[:-WINDOW_WORDS]
    ) * GOLDEN_RATIO
    # Pack the window index into the low 32 bits so each minimum also identifies its window.
    index_mask = np.uint64(2**32 - 1)
    minima = window_hashes & ~index_mask | np.arange(
        len(window_hashes), dtype=np.uint64
    )
    width = 1
    while stride := min(width, WINNOWING_WINDOW - width):
        minima = np.minimum(minima[:-stride], minima[stride:])
        width = width + stride
    minima = minima[rows[: len(minima)] == rows[PASSAGE_WORDS - 1 :]]
    return (minima[run_start_mask(minima)] & index_mask).astype(int)
