"""Byte-level BPE encoding and decoding of a corpus using merge ranks from a ``.tiktoken`` file."""

import base64
from collections.abc import Iterator, Mapping, Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.arrays import (
    binary_array,
    flatten_bytes,
    concat_lists,
    map_chunks,
    lengths_to_offsets,
)
from cohortlens.llm.corpus import sanitize_utf8
from cohortlens.llm.merges import BpeMerger
from cohortlens.llm.word_cache import SPLIT_PATTERN, WordCache

# Token IDs are packed into one binary value per text, the format that training code memory-maps.
ID_TYPE = np.dtype("<u4")


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a token-to-rank mapping from a file with one Base64 token and its rank per line."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode(
    documents: DataFrame,
    ranks: Mapping[bytes, int],
    carry: Sequence[str | Column] = ("doc_id",),
) -> DataFrame:
    """Tokenize ``text`` into ``ids``, packed as ``ID_TYPE`` bytes, keeping the ``carry`` columns.

    Each ``SPLIT_PATTERN`` match is encoded independently, equal ranks merge leftmost first, and
    there are no special tokens. Null or empty text yields no tokens, long text is not truncated,
    and invalid UTF-8 is replaced with U+FFFD. Null and duplicate document IDs pass through, other
    columns are ignored, and empty input gives empty output. No shuffle is required.
    """
    merger = BpeMerger(ranks)
    pattern = regex.compile(SPLIT_PATTERN)

    def encode_words(words: pa.StringArray) -> pa.ListArray:
        matches = [
            pattern.findall(word) for word in words.to_numpy(zero_copy_only=False)
        ]
        pieces = pa.array(
            list(chain.from_iterable(matches)), pa.binary()
        ).dictionary_encode()
        ids = merger.encode(pieces.dictionary).take(pieces.indices)
        return concat_lists(
            ids, lengths_to_offsets(np.fromiter(map(len, matches), int, len(matches)))
        )

    @F.arrow_udf("binary")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cache = WordCache(encode_words)
        for texts in batches:
            yield map_chunks(texts, lambda chunk: _pack_token_ids(cache.encode(chunk)))

    return documents.select(*carry, encode_udf(sanitize_utf8()).alias("ids"))


def decode(
    encoded: DataFrame,
    ranks: Mapping[bytes, int],
    carry: Sequence[str | Column] = ("doc_id",),
) -> DataFrame:
    """Decode ``ids`` into the binary column ``decoded``, keeping the ``carry`` columns.

    Null ``ids`` decode to empty bytes. An out-of-vocabulary ID raises an error. Rows pass through
    as in ``encode``.
    """
    id_to_token = {rank: token for token, rank in ranks.items()}
    vocabulary = pa.array(
        [id_to_token.get(rank) for rank in range(max(id_to_token) + 2)], pa.binary()
    )

    def decode_chunk(packed_ids: pa.BinaryArray) -> pa.BinaryArray:
        data, offsets = flatten_bytes(packed_ids)
        tokens = vocabulary.take(np.minimum(data.view(ID_TYPE), len(vocabulary) - 1))
        if tokens.null_count:
            raise ValueError("an id is not in the vocabulary")
        token_bytes, token_offsets = flatten_bytes(tokens)
        return binary_array(token_bytes, token_offsets[offsets // ID_TYPE.itemsize])

    @F.arrow_udf("binary")
    def decode_udf(packed_ids: pa.Array) -> pa.Array:
        return map_chunks(packed_ids, decode_chunk)

    return encoded.select(
        *carry, decode_udf(F.coalesce("ids", F.lit(b""))).alias("decoded")
    )


def token_count(ids: str | Column) -> Column:
    return (F.octet_length(ids) / ID_TYPE.itemsize).cast("long")


def _pack_token_ids(ids: pa.ListArray) -> pa.BinaryArray:
    return binary_array(ids.values.to_numpy().astype(ID_TYPE), ids.offsets.to_numpy())
