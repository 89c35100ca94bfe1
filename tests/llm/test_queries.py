"""Test the logic that corpus jobs add on top of their operators, using generated tables."""

import hashlib
import zlib

import numpy as np
import pandas as pd
import pytest

from cohortlens.llm import queries
from cohortlens.llm.__main__ import main
from tests.llm.test_neighbours import validate_and_compute_recall


@pytest.fixture(scope="module")
def table(small_data):
    return pd.read_parquet(f"{small_data}/documents.parquet")


def join_with_input(input_pdf, result_df):
    joined_pdf = input_pdf.merge(result_df.toPandas(), on="doc_id", validate="1:1")
    assert len(joined_pdf) == len(input_pdf)
    return joined_pdf


def test_cli_writes_balanced_shards(spark, small_data, table, tmp_path):
    main(["balanced_shards", "--data", small_data, "--save", str(tmp_path / "shards")])
    joined_pdf = join_with_input(table, spark.read.parquet(str(tmp_path / "shards")))
    text_bytes = joined_pdf.text.str.encode("utf-8")
    assert (joined_pdf["size"] == text_bytes.map(len) + 16).all()
    assert (joined_pdf.text_crc32 == text_bytes.map(zlib.crc32)).all()
    assert (joined_pdf.groupby("text").shard.nunique() == 1).all()
    loads = joined_pdf.groupby("shard")["size"].sum()
    assert list(loads.index) == list(range(40)) and loads.max() < 1.01 * loads.min()


def test_language_accuracy_on_held_out_documents(spark, small_data, table):
    joined_pdf = join_with_input(table, queries.predicted_languages(spark, small_data))
    assert list(joined_pdf.held_out) == [
        zlib.crc32(str(n).encode()) % 5 == 0 for n in joined_pdf.doc_id
    ]
    assert (joined_pdf.lang_pred == joined_pdf.lang)[joined_pdf.held_out].mean() >= 0.98
    assert joined_pdf.rejected.mean() < 0.01


def test_embedding_search_meets_recall_target(spark, small_data):
    vectors_pdf = pd.read_parquet(f"{small_data}/embeddings.parquet").sort_values(
        "vec_id"
    )
    matches = queries.similar_embeddings(spark, small_data).collect()
    assert (
        validate_and_compute_recall(
            matches, np.stack(vectors_pdf.embedding), range(0, len(vectors_pdf), 20), 20
        )
        >= 0.9
    )
