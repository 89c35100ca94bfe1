import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from cohortlens.llm import bpe
from cohortlens.llm.corpus import resolve_tokenizer_path
from cohortlens.llm.merges import BpeMerger
from cohortlens.llm.queries import MULTILINGUAL_RANKS
from cohortlens.llm.word_cache import SPLIT_PATTERN
from tests.llm.support import make_edge_case_texts, make_documents, random_text
from tests.support import get_executed_plan, sort_rows, collect_sorted


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(resolve_tokenizer_path(MULTILINGUAL_RANKS))


def make_tiktoken_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def test_encoding_matches_tiktoken_and_round_trips(spark, ranks):
    texts = [
        *make_edge_case_texts(),
        "a" * 20_001,
        random_text(1, 2000).replace(" ", ""),
        random_text(2, 100_000),
    ]
    rows = [*enumerate(texts), (None, None), (-1, "twice"), (-1, "twice")]
    result_df = bpe.decode(
        bpe.encode(make_documents(spark, rows), ranks), ranks, ["doc_id", "ids"]
    )
    encode = make_tiktoken_encoder(ranks)
    assert collect_sorted(result_df) == sort_rows(
        (doc_id, np.array(encode(text or ""), "<u4").tobytes(), (text or "").encode())
        for doc_id, text in rows
    )
    assert "Exchange" not in get_executed_plan(result_df)


@settings(deadline=None, max_examples=60, database=None, derandomize=True)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=20),
    st.lists(st.text("ab", min_size=1, max_size=40), min_size=1),
)
def test_merges_match_tiktoken_for_any_vocabulary(tokens, pieces):
    vocabulary = [bytes([byte]) for byte in range(256)] + [
        token.encode() for token in tokens
    ]
    ranks = {token: rank for rank, token in enumerate(vocabulary)}
    pieces = [*pieces, (pieces[0] * 600)[:600]]
    token_ids = BpeMerger(ranks).encode(pa.array(pieces, pa.binary()))
    assert token_ids.to_pylist() == list(map(make_tiktoken_encoder(ranks), pieces))


def test_empty_null_and_malformed_input(spark, ranks):
    assert (
        bpe.decode(bpe.encode(make_documents(spark, []), ranks), ranks).collect() == []
    )
    assert collect_sorted(bpe.encode(make_documents(spark, [(1, None)]), ranks)) == [
        (1, b"")
    ]
    # The invalid UTF-8 byte and the out-of-vocabulary token ID are synthetic.
    malformed_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF' AS STRING) AS text")
    assert collect_sorted(bpe.decode(bpe.encode(malformed_df, ranks), ranks)) == [
        (1, "a\ufffd".encode())
    ]
    with pytest.raises(PythonException, match="not in the vocabulary"):
        bpe.decode(spark.sql("SELECT 1 AS doc_id, X'FFFFFFFF' AS ids"), ranks).collect()
