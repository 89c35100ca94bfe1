"""Cost-balanced packing of documents into training sequences.

With attention masked at document boundaries, a piece of n tokens costs n + w n^2. Pieces are
processed longest first, and each is assigned to the lowest-cost sequence with enough free capacity,
so that the sequences of a training step take about the same time.

Each task packs its own documents, in pools of a few thousand sequences. This adds less than one
sequence of padding per pool, so there is no need to shuffle the tokens.
"""

import heapq
import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.arrays import binary_array, lengths_to_offsets, iter_chunks
from cohortlens.llm.bpe import ID_TYPE
from cohortlens.llm.corpus import sanitize_utf8
from cohortlens.llm.word_cache import WordCache
from cohortlens.llm.word_encoder import WordEncoder

PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "ids binary"
)
# A sequence id is the partition id followed by a per-partition counter of this many bits.
SEQUENCE_BITS = 32
PIECES_PER_BATCH = 1024


@dataclass(frozen=True)
class PackingConfig:
    """Settings for sequences of ``capacity`` tokens, with ``end_id`` terminating each document.

    ``attention_weight`` is w, which is 1 / (6 d) for a transformer of width d. ``slack`` is the
    fraction of padding allowed so that fewer documents have to be split. A pool is packed as soon
    as it reaches ``pool_tokens`` tokens.
    """

    capacity: int = 1024
    end_id: int = 0
    attention_weight: float = 1 / (6 * 1024)
    slack: float = 0.005
    pool_tokens: int = 4_000_000

    def cost(self, length: int) -> float:
        return length + self.attention_weight * length * length


class Piece(NamedTuple):
    document: int
    start: int
    length: int
    sequence: int
    offset: int


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str | Path,
    packing: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Tokenize and pack documents, returning one ``PIECE_SCHEMA`` row per document piece.

    ``tokenizer_file`` defines a byte-level BPE for the tokenizers library. Special token strings in
    the input are encoded as ordinary text. ``start`` is the piece's token offset in its document,
    and ``offset`` is its token offset in its sequence. ``ids`` holds little-endian uint32 values.

    Null or empty text encodes to just the end id. A long document fills whole sequences, and its
    remainder is packed. Ties in length are broken by ``doc_id``. Duplicate rows and rows with a
    null id are packed like any other, other columns are ignored, and empty input produces empty
    output. The sequences depend on which rows share a partition but not on their order, so a
    retried task produces the same sequences.
    """
    encoder = WordEncoder(Path(tokenizer_file).read_text(encoding="utf-8"))
    df = documents.select(F.col("doc_id").cast("long"), sanitize_utf8().alias("text"))
    df = df.sortWithinPartitions("doc_id", "text").withColumn(
        "part", F.spark_partition_id()
    )
    return df.mapInArrow(partial(_pack_partition, encoder, packing), PIECE_SCHEMA)


def build_training_sequences(
    pieces: DataFrame, packing: PackingConfig = PackingConfig()
) -> DataFrame:
    """Return each sequence's ``ids`` padded with the end id, its piece ``lengths`` and ``cost``."""
    padding = F.lit(np.array(packing.end_id, ID_TYPE).tobytes())
    ids = F.aggregate(
        F.col("pieces.ids"), F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("offset", "length", "ids"))).alias(
                "pieces"
            ),
            F.sum(packing.cost(F.col("length"))).alias("cost"),
        )
        .select(
            "sequence_id",
            F.rpad(ids, packing.capacity * ID_TYPE.itemsize, padding).alias("ids"),
            F.col("pieces.length").alias("lengths"),
            "cost",
        )
    )


def pack_balanced(lengths: Sequence[int], packing: PackingConfig) -> list[Piece]:
    """Pack documents with the given ``lengths`` into the fewest sequences, allowing for slack.

    A document that fits in no sequence is split: it fills the sequence with the most free capacity,
    and its remainder is requeued.
    """
    capacity = packing.capacity
    total_tokens = sum(lengths)
    n_sequences = max(
        math.ceil(total_tokens / capacity),
        int(total_tokens * (1 + packing.slack) / capacity),
    )
    pending = sorted((-length, doc_idx, 0) for doc_idx, length in enumerate(lengths))
    # Lengths never increase, so a sequence that can fit one piece is a candidate for the next.
    fill_heap = [(0, 0.0, seq_idx) for seq_idx in range(n_sequences)]
    candidate_heap: list[tuple[float, int, int]] = []
    pieces = []
    while pending:
        neg_length, doc_idx, start = heapq.heappop(pending)
        while fill_heap and fill_heap[0][0] - neg_length <= capacity:
            used, cost, seq_idx = heapq.heappop(fill_heap)
            heapq.heappush(candidate_heap, (cost, seq_idx, used))
        if candidate_heap:
            cost, seq_idx, used = heapq.heappop(candidate_heap)
        else:
            used, cost, seq_idx = heapq.heappop(fill_heap)
        length = min(-neg_length, capacity - used)
        pieces.append(Piece(doc_idx, start, length, seq_idx, used))
        if length < -neg_length:
            heapq.heappush(pending, (neg_length + length, doc_idx, start + length))
        if used + length < capacity:
            heapq.heappush(
                fill_heap, (used + length, cost + packing.cost(length), seq_idx)
            )
    return pieces


def _pack_partition(
    encoder: WordEncoder, packing: PackingConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    next_sequence_id = first_batch["part"][0].as_py() << SEQUENCE_BITS
    for doc_ids, tokens in _iter_document_pools(
        chain([first_batch], batches), WordCache(encoder.start()), packing
    ):
        pieces = pack_balanced(list(map(len, tokens)), packing)
        for start in range(0, len(pieces), PIECES_PER_BATCH):
            yield _to_record_batch(
                pieces[start : start + PIECES_PER_BATCH],
                doc_ids,
                tokens,
                next_sequence_id,
            )
        next_sequence_id += 1 + max(piece.sequence for piece in pieces)


def _iter_document_pools(
    batches: Iterable[pa.RecordBatch], cache: WordCache, packing: PackingConfig
) -> Iterator[tuple[list[int | None], list[np.ndarray]]]:
    """Yield the document ids and tokens of each pool. Both lists are reused for the next pool."""
    doc_ids, tokens = [], []
    for chunk in iter_chunks(batches, "text"):
        encoded = cache.encode(chunk["text"])
        end_offsets = encoded.offsets.to_numpy()[1:]
        terminated_ids = np.insert(
            encoded.values.to_numpy().view(ID_TYPE), end_offsets, packing.end_id
        )
        doc_ids += chunk["doc_id"].to_pylist()
        tokens += np.split(
            terminated_ids, end_offsets[:-1] + np.arange(1, len(end_offsets))
        )
        if sum(map(len, tokens)) >= packing.pool_tokens:
            yield doc_ids, tokens
            del doc_ids[:], tokens[:]
    if tokens:
        yield doc_ids, tokens


def _to_record_batch(
    pieces: list[Piece],
    doc_ids: list[int | None],
    tokens: list[np.ndarray],
    first_sequence_id: int,
) -> pa.RecordBatch:
    doc_indices, starts, lengths, seq_indices, offsets = np.array(pieces).T
    token_ids = np.concatenate(
        [tokens[p.document][p.start : p.start + p.length] for p in pieces]
    )
    return pa.record_batch(
        {
            "doc_id": pa.array([doc_ids[i] for i in doc_indices], pa.int64()),
            "start": starts,
            "length": lengths,
            "doc_tokens": [len(tokens[i]) for i in doc_indices],
            "sequence_id": first_sequence_id + seq_indices,
            "offset": offsets,
            "ids": binary_array(token_ids, lengths_to_offsets(lengths)),
        }
    )
