import pytest
from pyspark.sql import functions as F

from cohortlens.llm import fingerprints as fp
from tests.llm.support import make_documents, random_text
from tests.support import get_executed_plan

LINES = [random_text(seed, 12) for seed in range(40)]
ZERO_FINGERPRINT = "0" * fp.LANES * fp.LANE_DIGITS


def compute_fingerprints(spark, *texts):
    result_df = fp.document_fingerprints(make_documents(spark, enumerate(texts)))
    return [fingerprint for _, fingerprint in sorted(result_df.collect())]


def test_fingerprint_ignores_order_but_not_multiplicity_or_content(spark):
    base, reordered, spaced, duplicated, changed = compute_fingerprints(
        spark, "a\nb\nc", "c\na\nb", "a\r\n\r\nb\n\nc\n", "a\na\nb\nc", "a\nb\nC"
    )
    assert base == reordered == spaced
    assert len({base, duplicated, changed, ZERO_FINGERPRINT}) == 4


def test_fingerprints_are_additive_per_lane(spark):
    def parse_lanes(hex_digest):
        return [int(hex_digest[i : i + 8], 16) for i in range(0, len(hex_digest), 8)]

    lanes_a, lanes_b, combined = map(
        parse_lanes, compute_fingerprints(spark, "a", "b", "b\n" + "a\n" * 150_000)
    )
    assert combined == [(150_000 * x + y) % 2**32 for x, y in zip(lanes_a, lanes_b)]


def test_incremental_updates_match_full_recompute(spark):
    pairs = [("a\nb\nc", "a\nx"), ("a\na", "a"), ("", "b\nc"), ("a", "b\na")]
    pairs += [("a", None), (None, None)]
    old, new = F.col("old"), F.col("new")
    stored = fp.from_hex(fp.to_hex(fp.fingerprint(old)))
    result_df = make_documents(spark, pairs, "old string, new string").select(
        fp.fingerprint(new),
        fp.update_fingerprint(stored, old, new),
        fp.insert(
            fp.subtract_paragraphs(stored, fp.split_paragraphs(old)),
            fp.split_paragraphs(new),
        ),
    )
    assert all(
        expected == updated == replaced
        for expected, updated, replaced in result_df.collect()
    )


def test_similarity_estimates_paragraph_jaccard_index(spark):
    pairs = [
        (k, "\n".join(LINES[:20]), "\n".join(LINES[k : k + 20]))
        for k in (0, 1, 5, 10, 20)
    ]
    pairs += [(30, None, ""), (31, None, "a")]
    similarity = fp.estimate_similarity(
        fp.fingerprint(F.col("a")), fp.fingerprint(F.col("b"))
    )
    df = make_documents(spark, pairs, "k int, a string, b string")
    estimates = dict(df.select("k", similarity).collect())
    assert (estimates.pop(0), estimates.pop(30), estimates.pop(31)) == (1, 1, 0)
    for k, value in estimates.items():
        assert 0 <= value < 1
        assert value == pytest.approx((20 - k) / (20 + k), abs=0.2)


def test_corpus_fingerprint_is_independent_of_document_boundaries(spark):
    rows = [
        ("x", "a\nb"),
        ("x", "c"),
        ("x", None),
        (None, "c\nb\na"),
        ("y", "a"),
        ("y", "a"),
    ]
    df = make_documents(spark, rows, "source string, text string")
    combined, duplicated = compute_fingerprints(spark, "a\nb\nc", "a\na")
    actual = dict(fp.corpus_fingerprints(df, ["source"]).collect())
    assert actual == {"x": combined, None: combined, "y": duplicated}
    assert fp.corpus_fingerprints(df.limit(0)).first().fingerprint == ZERO_FINGERPRINT


def test_handles_edge_case_rows_without_udfs_or_shuffle(spark):
    result_df = fp.document_fingerprints(
        make_documents(spark, [(None, None), (1, ""), (1, "")])
    )
    assert [tuple(row) for row in result_df.collect()] == [
        (None, ZERO_FINGERPRINT),
        (1, ZERO_FINGERPRINT),
        (1, ZERO_FINGERPRINT),
    ]
    assert not any(
        node in get_executed_plan(result_df) for node in ("Python", "Arrow", "Exchange")
    )
    assert compute_fingerprints(spark) == []
