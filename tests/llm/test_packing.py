import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from cohortlens.llm.corpus import resolve_tokenizer_path
from cohortlens.llm.packing import (
    PackingConfig,
    pack_balanced,
    pack_documents,
    build_training_sequences,
)
from cohortlens.llm.queries import PACKING_TOKENIZER
from tests.llm.support import make_edge_case_texts, make_documents, random_text
from tests.support import get_executed_plan, sort_rows, collect_sorted


def pack(df, config=PackingConfig()):
    return pack_documents(df, resolve_tokenizer_path(PACKING_TOKENIZER), config)


def reassemble_token_ids(chunks, id_col, offset_col):
    """Concatenate token IDs per document or sequence, asserting that chunks are contiguous."""
    ids = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk[offset_col]):
        assert chunk[offset_col] == len(ids[chunk[id_col]])
        assert 4 * chunk.length == len(chunk.ids) > 0
        ids[chunk[id_col]] += np.frombuffer(chunk.ids, "<u4").tolist()
    return ids


def test_packs_each_token_exactly_once_with_minimal_padding(spark):
    texts = [
        *make_edge_case_texts(),
        None,
        "a" * 50_000,
        *(random_text(n, n * n) for n in range(60)),
    ]
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(PACKING_TOKENIZER)))
    tokenizer.encode_special_tokens = True
    expected = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for text in texts
    ]
    packed_df = pack(make_documents(spark, enumerate(texts)))
    chunks = packed_df.collect()
    assert reassemble_token_ids(chunks, "doc_id", "start") == dict(enumerate(expected))
    assert all(chunk.doc_tokens == len(expected[chunk.doc_id]) for chunk in chunks)
    sequences = reassemble_token_ids(chunks, "sequence_id", "offset")
    assert max(map(len, sequences.values())) == 1024
    assert len(sequences) <= 1.005 * sum(map(len, expected)) / 1024 + 3
    assert "Exchange" not in get_executed_plan(packed_df)
    for row in build_training_sequences(packed_df).collect():
        token_ids = sequences.pop(row.sequence_id)
        assert np.frombuffer(row.ids, "<u4").tolist() == token_ids + [0] * (
            1024 - sum(row.lengths)
        )
    assert not sequences


@pytest.mark.parametrize("longest", [30, 100, 400])
def test_assigns_each_chunk_to_lowest_cost_sequence_with_capacity(longest):
    config = PackingConfig(capacity=100, attention_weight=0.05, slack=0)
    remaining = random.Random(longest).choices(range(1, longest), k=300)
    lengths = [0] * -(-sum(remaining) // 100)
    costs = [0.0] * len(lengths)
    for chunk in pack_balanced(list(remaining), config):
        assert remaining[chunk.document] == max(remaining)
        if feasible_costs := [
            cost
            for cost, length in zip(costs, lengths)
            if length + max(remaining) <= 100
        ]:
            assert (costs[chunk.sequence], chunk.length) == (
                min(feasible_costs),
                max(remaining),
            )
        else:
            assert chunk.length == 100 - min(lengths)
        remaining[chunk.document] -= chunk.length
        lengths[chunk.sequence] += chunk.length
        costs[chunk.sequence] += config.cost(chunk.length)
    assert not any(remaining) and max(lengths) <= 100


def test_packing_ignores_row_order_and_assigns_unique_positions_across_pools(spark):
    rows = [(n, random_text(n, 50_000)) for n in range(20)]
    small_pool_config = PackingConfig(pool_tokens=1000)
    forward, backward = (
        collect_sorted(
            pack(make_documents(spark, input_rows).coalesce(1), small_pool_config).drop(
                "ids"
            )
        )
        for input_rows in (rows, rows[::-1])
    )
    assert forward == backward
    assert len({chunk[-2:] for chunk in forward}) == len(forward)


def test_edge_case_rows_and_unsupported_tokenizer(spark):
    packed_df = pack(make_documents(spark, [(None, "a"), (1, ""), (1, "")]))
    assert collect_sorted(packed_df.select("doc_id", "length")) == sort_rows(
        [(None, 2), (1, 1), (1, 1)]
    )
    assert pack(make_documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="byte-level"):
        pack_documents(
            make_documents(spark, []), resolve_tokenizer_path("word_bpe_49k.json")
        )
