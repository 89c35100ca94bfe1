"""Detect PII (emails, IP addresses, card and phone numbers) using only built-in expressions."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortlens.llm.spans import let, find_match_spans

# Spans of this type sort by start offset, then by detector order.
SPANS_TYPE = "array<struct<start:int,order:int,end:int,kind:string,value:string>>"


class Detector(NamedTuple):
    """A PII detector. ``entity`` normalises a match of ``pattern``, or returns null if invalid."""

    kind: str
    pattern: str
    entity: Callable[[Column], Column]


def _normalize_ip_address(match: Column) -> Column:
    octets = F.transform(F.split(match, r"\."), lambda octet: octet.try_cast("int"))
    return F.when(
        F.forall(octets, lambda octet: octet <= 255), F.concat_ws(".", octets)
    )


def _normalize_card_number(match: Column) -> Column:
    def luhn_term(digit: Column, position: Column) -> Column:
        weighted = digit.cast("int") * (1 + position % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    def validate_luhn(digits: Column) -> Column:
        terms = F.transform(F.split(F.reverse(digits), ""), luhn_term)
        return F.when(
            F.aggregate(terms, F.lit(0), lambda acc, x: acc + x) % 10 == 0, digits
        )

    return let(_extract_digits(match, 14, 19), validate_luhn)


def _normalize_phone_number(match: Column) -> Column:
    return _extract_digits(match, 10, 15)


def _extract_digits(match: Column, min_digits: int, max_digits: int) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    return F.when(F.length(digits).between(min_digits, max_digits), digits)


# The lookbehinds and possessive quantifiers do not change what matches. They prevent quadratic
# backtracking and stack overflows on long runs of letters or digits.
DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        F.lower,
    ),
    Detector("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _normalize_ip_address),
    Detector("card", r"[0-9](?:[\x20-]?[0-9])++", _normalize_card_number),
    Detector("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _normalize_phone_number),
)
KINDS = tuple(detector.kind for detector in DETECTORS)


def find_entity_spans(text: Column) -> Column:
    """Return the sorted spans of all valid matches, each with a ``kind`` and normalised ``value``.

    Each kind is matched independently, so spans of different kinds may overlap. A match that fails
    validation is dropped, and its substrings are not retried. Null text has no spans.
    """
    spans = F.concat(*(_detect(text, order) for order in range(len(DETECTORS))))
    return F.when(text.rlike("[0-9@]"), F.sort_array(spans)).otherwise(empty_spans())


def empty_spans() -> Column:
    return F.array().cast(SPANS_TYPE)


def make_entity_span(match: Column, order: int, kind: Column, value: Column) -> Column:
    """Build a ``SPANS_TYPE`` element with the offsets of ``match``."""
    return F.struct(
        match["start"].alias("start"),
        F.lit(order).alias("order"),
        match["end"].alias("end"),
        kind.alias("kind"),
        value.alias("value"),
    )


def _detect(text: Column, order: int) -> Column:
    kind, pattern, normalize = DETECTORS[order]
    spans = F.transform(
        find_match_spans(text, pattern),
        lambda m: make_entity_span(m, order, F.lit(kind), normalize(m["value"])),
    )
    return F.filter(spans, lambda span: span["value"].isNotNull())
