import random

import pytest

from cohortlens.llm.language import EXCERPT_CHARS, fit_dictionaries, identify_languages
from tests.llm.support import collect_by_id, make_documents, words
from tests.support import get_executed_plan, sort_rows, collect_sorted

SCHEMA = "doc_id long, text string, lang string"
# Synthetic languages that share an alphabet and differ only in vocabulary.
VOCABULARIES = {lang: words(seed, 300) for seed, lang in enumerate(("aa", "bb", "cc"))}


def random_text_in_language(lang, count, seed=0):
    return " ".join(random.Random(seed).choices(VOCABULARIES[lang], k=count))


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (n, random_text_in_language(lang, 200, n + 1), lang)
        for n, lang in enumerate(["aa", "bb", "cc"] * 20)
    ]
    return make_documents(
        spark, [*rows, (None, None, "dd"), (1, "12", "ee"), (2, "word", None)], SCHEMA
    )


@pytest.fixture(scope="module")
def dictionaries(labelled):
    return fit_dictionaries(labelled)


def test_classifies_full_text_and_rejects_low_margin_predictions(spark, dictionaries):
    texts = [
        random_text_in_language("aa", 4),
        random_text_in_language("bb", 50).upper(),
        f"{random_text_in_language('aa', 20_000)} {random_text_in_language('cc', 80_000)}",
        "Это совсем другой язык",
    ]
    result_df = identify_languages(
        make_documents(spark, enumerate(texts)), dictionaries
    )
    predictions = collect_by_id(result_df)
    assert [predictions[n].lang_pred for n in range(3)] == ["aa", "bb", "cc"]
    assert [predictions[n].rejected for n in range(4)] == [False, False, False, True]
    assert predictions[3].lang_pred in VOCABULARIES
    assert all(0 <= row.score <= 1 for row in predictions.values())
    assert "Exchange" not in get_executed_plan(result_df)


def test_training_sample_is_bounded_and_ignores_order_and_duplicates(
    labelled, dictionaries
):
    assert set(dictionaries) == set(VOCABULARIES)
    assert fit_dictionaries(labelled.union(labelled).repartition(5)) == dictionaries
    assert max(map(len, fit_dictionaries(labelled, 4).values())) <= 4 * (
        EXCERPT_CHARS + 1
    )
    with pytest.raises(ValueError, match="max_languages"):
        fit_dictionaries(labelled, 4, max_languages=2)


def test_handles_edge_case_rows(spark, dictionaries):
    rows = [(None, None), (1, ""), (2, "12 + 3"), (2, "12 + 3")]
    result_df = identify_languages(make_documents(spark, rows), dictionaries)
    assert collect_sorted(result_df) == sort_rows(
        (doc_id, "und", 0.0, True) for doc_id, _ in rows
    )
    assert identify_languages(make_documents(spark, []), dictionaries).collect() == []


def test_fewer_than_two_languages(spark):
    df = make_documents(spark, [(1, "word")])
    no_dictionaries = fit_dictionaries(make_documents(spark, [], SCHEMA))
    assert collect_sorted(identify_languages(df, no_dictionaries)) == [
        (1, "und", 0.0, False)
    ]
    assert collect_sorted(identify_languages(df, {"aa": b"a"})) == [
        (1, "aa", 1.0, False)
    ]
