"""Homomorphic multiset fingerprints of texts, with built-in expressions only.

Each paragraph is hashed to a vector of 64 signed 16-bit numbers. A fingerprint is the sum of these
vectors, each lane modulo 2^32. So it ignores the order of paragraphs but not how often they occur,
a paragraph can be inserted or deleted without the rest of the text, and fingerprints of documents
add up to that of their corpus. This guards against accidents; it is too narrow to stop a forger.

The lanes are wider than the numbers added to them, so a fingerprint is also a random projection of
the paragraph counts, and two of them tell how much their texts have in common.

A paragraph is a non-empty line, compared exactly. A null or empty text has none, and the zero
fingerprint. Texts of any length are hashed whole.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.spans import let

LANES = 64
LANE_BITS = 32
ENTRY_BITS = 16
LANE_DIGITS = LANE_BITS // 4


def split_paragraphs(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\r\n]+"), "")


def fingerprint(text: Column) -> Column:
    """The lanes of a text's fingerprint."""
    return insert(_zero_fingerprint(), split_paragraphs(text))


def insert(lanes: Column, added: Column) -> Column:
    """The fingerprint with an array of paragraphs added."""
    return _accumulate(lanes, added, 1)


def subtract_paragraphs(lanes: Column, removed: Column) -> Column:
    """The fingerprint with an array of paragraphs taken away."""
    return _accumulate(lanes, removed, -1)


def update_fingerprint(lanes: Column, old_text: Column, new_text: Column) -> Column:
    """From the fingerprint of ``old_text`` to that of ``new_text``.

    Paragraphs that kept their place are not hashed again.
    """
    places = F.arrays_zip(
        split_paragraphs(old_text).alias("old"), split_paragraphs(new_text).alias("new")
    )
    changed = F.filter(places, lambda place: ~place["old"].eqNullSafe(place["new"]))
    return let(
        changed,
        lambda c: insert(
            subtract_paragraphs(lanes, F.array_compact(c["old"])),
            F.array_compact(c["new"]),
        ),
    )


def estimate_similarity(left: Column, right: Column) -> Column:
    """The share of paragraphs that two texts have in common, estimated from their fingerprints.

    It is the Tanimoto coefficient of the lanes, from 0 to 1, with a standard error below 0.1. Equal
    fingerprints, and only they, have likeness 1.
    """

    def total(terms: Column) -> Column:
        return F.aggregate(terms, F.lit(0.0), lambda so_far, term: so_far + term)

    shared = total(F.zip_with(left, right, lambda a, b: _to_signed(a) * _to_signed(b)))
    apart = total(F.zip_with(left, right, lambda a, b: F.pow(_to_signed(a - b), 2)))
    estimate = let(
        F.greatest(shared, F.lit(0.0)), lambda common: common / (common + apart)
    )
    return F.when(left == right, 1.0).otherwise(estimate)


def to_hex(lanes: Column) -> Column:
    digits = F.transform(lanes, lambda lane: F.lpad(F.hex(lane), LANE_DIGITS, "0"))
    return F.lower(F.array_join(digits, ""))


def from_hex(digits: Column) -> Column:
    lanes = F.regexp_extract_all(digits, F.lit(f".{{{LANE_DIGITS}}}"), 0)
    return F.transform(lanes, lambda lane: F.conv(lane, 16, 10).cast("long"))


def document_fingerprints(documents: DataFrame) -> DataFrame:
    """``doc_id`` and hexadecimal ``fingerprint`` of each row, without a shuffle.

    Null and repeated ids pass through, other columns are ignored, and no rows give no rows.
    """
    return documents.select(
        "doc_id", to_hex(fingerprint(F.col("text"))).alias("fingerprint")
    )


def corpus_fingerprints(documents: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One hexadecimal ``fingerprint`` of all paragraphs, for each group ``by`` or for the table.

    It shows that a copy, a reshuffle or a new division into documents lost and added nothing. Each
    task adds up its own rows first, so a hot group costs no more than another. Repeated rows count,
    null is a group like any other, and an ungrouped empty table has the zero fingerprint.
    """
    rows = documents.select(
        F.struct(*by).alias("key"), fingerprint(F.col("text")).alias("lanes")
    )
    sums = [F.sum(F.col("lanes")[lane].cast("decimal(28,0)")) for lane in range(LANES)]
    lanes = F.transform(
        F.array(*sums), lambda s: _wrap_unsigned(F.coalesce(s, F.lit(0))).cast("long")
    )
    if not by:
        return rows.agg(to_hex(lanes).alias("fingerprint"))
    totals = rows.groupBy("key").agg(to_hex(lanes).alias("fingerprint"))
    return totals.select("key.*", "fingerprint")


def _accumulate(lanes: Column, units: Column, sign: int) -> Column:
    def add(sums: Column, digest: Column) -> Column:
        return F.transform(
            sums,
            lambda s, lane: s
            + sign * F.shiftright(F.xxhash64(lane, digest), 64 - ENTRY_BITS),
        )

    digests = F.transform(units, lambda unit: F.unhex(F.sha2(unit, 256)))
    return F.aggregate(
        digests, lanes, add, lambda sums: F.transform(sums, _wrap_unsigned)
    )


def _zero_fingerprint() -> Column:
    return F.array_repeat(F.lit(0).cast("long"), LANES)


def _wrap_unsigned(number: Column) -> Column:
    return F.pmod(number, F.lit(1 << LANE_BITS))


def _to_signed(lane: Column) -> Column:
    half = 1 << (LANE_BITS - 1)
    return (_wrap_unsigned(lane + half) - half).cast("double")
