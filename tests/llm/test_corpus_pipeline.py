"""Test that each stage's output feeds the next. All texts and the email address are synthetic."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cohortlens.llm.corpus import DOCUMENT_COLUMNS
from tests.llm.support import make_documents
from tests.llm.test_language import random_text_in_language
from tests.support import sort_rows, collect_sorted

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
STAGES = dict(corpus_pipeline.STAGES)


def test_pipeline_handles_injected_defects_and_preserves_clean_documents(
    spark, tmp_path
):
    passage = random_text_in_language("aa", 60, seed=99)
    clean_texts = {
        n: random_text_in_language("bb" if n % 2 else "aa", 200, n) for n in range(20)
    }
    texts = {
        **clean_texts,
        20: None,
        21: "12345",
        22: clean_texts[0],
        24: f"{clean_texts[2]} again",
        26: f"{passage}\n{random_text_in_language('aa', 80, 26)}",
        28: f"{passage}\n{random_text_in_language('aa', 80, 28)}",
        30: passage,
        32: f"{random_text_in_language('aa', 20_000, 32)} someone@example.org",
    }
    rows = [(n, text, "bb" if n % 2 else "aa", None, None) for n, text in texts.items()]
    rows += [rows[4], (None, random_text_in_language("bb", 50, 77), None, "web", 0)]
    make_documents(spark, rows, SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    packed_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))

    stage_dfs = [
        spark.read.parquet(str(tmp_path / "out" / name)) for name in list(STAGES)[:-1]
    ]
    assert all(tuple(df.columns) == DOCUMENT_COLUMNS for df in stage_dfs)
    assert [df.count() for df in stage_dfs] == [28, 25, 24, 24]
    expected = {
        **clean_texts,
        26: texts[26],
        28: random_text_in_language("aa", 80, 28),
        32: f"{random_text_in_language('aa', 20_000, 32)} [EMAIL]",
        None: rows[-1][1],
    }
    final_df = stage_dfs[-1]
    assert collect_sorted(final_df.select("doc_id", "text", "n_chars")) == sort_rows(
        (n, text, len(text)) for n, text in expected.items()
    )
    assert collect_sorted(
        final_df.filter(F.isnull("doc_id")).select("lang", "source")
    ) == [("bb", "web")]
    assert {row.doc_id for row in packed_df.collect()} == set(expected)


@pytest.mark.parametrize("name, kept", list(zip(STAGES, [0, 2, 3, 3, 3])))
def test_stage_handles_nulls_duplicates_and_empty_input(spark, name, kept):
    df = make_documents(spark, [(None,) * 5, *[(1, "", "aa", "web", 0)] * 2], SCHEMA)
    assert len(STAGES[name](spark, df, "").collect()) == kept
    assert STAGES[name](spark, df.limit(0), "").collect() == []
