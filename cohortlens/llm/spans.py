"""Find and replace text spans using only built-in expressions.

A span is a struct with ``start`` and ``end``: zero-based code point offsets, with ``end``
exclusive. All operations are near-linear in the text length, regardless of the number of spans.
"""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Slicing UTF-8 scans from the start of the text each time; fixed-width UTF-32 allows random access.
WIDE_ENCODING = "UTF-32"
WIDE_BYTES = 4
BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it in a loop."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array, doubling the stride at each step."""
    strides = F.expr(f"array({', '.join(str(1 << bit) for bit in range(31))})")

    def scan_step(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc,
            lambda x, i: F.when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    return let(
        values,
        lambda v: F.aggregate(F.filter(strides, lambda s: s < F.size(v)), v, scan_step),
    )


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return the span and ``value`` of each leftmost, non-overlapping, non-empty match."""

    def make_span(value: Column, end: Column) -> Column:
        start = end - F.length(value)
        return F.struct(start.alias("start"), end.alias("end"), value.alias("value"))

    def locate_matches(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        offset_deltas = F.zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        spans = F.zip_with(values, prefix_scan(offset_deltas, operator.add), make_span)
        return F.when(F.size(values) > 0, spans).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def encode_utf32(text: Column) -> Column:
    """Encode the text as UTF-32 for use with ``slice_utf32``."""
    return F.encode(text, WIDE_ENCODING)


def slice_utf32(encoded: Column, start: Column, end: Column) -> Column:
    """Decode the code points in ``[start, end)``. Returns an empty string if ``end <= start``."""
    sliced = F.substring(
        encoded, start * WIDE_BYTES + 1, F.greatest(end - start, F.lit(0)) * WIDE_BYTES
    )
    # The decoder strips one leading BOM, so prepend one to preserve any BOM in the text itself.
    return F.decode(F.concat(F.lit(BYTE_ORDER_MARK), sliced), WIDE_ENCODING)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column, Column], Column]
) -> Column:
    """Replace each span in the text with ``replacement(span, length)``.

    ``spans`` must be sorted by start and may overlap. ``length`` is the number of code points not
    covered by an earlier span. Spans with no such code points are skipped.
    """

    def build_text(encoded: Column, prev_ends: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            length = span["end"] - F.greatest(span["start"], prev_ends[i])
            replacement_text = F.when(length > 0, replacement(span, length)).otherwise(
                ""
            )
            return F.concat(
                slice_utf32(encoded, prev_ends[i], span["start"]), replacement_text
            )

        tail = slice_utf32(
            encoded,
            F.element_at(prev_ends, -1),
            (F.length(encoded) / WIDE_BYTES).cast("int"),
        )
        return F.concat(F.array_join(F.transform(spans, build_segment), ""), tail)

    running_max_ends = F.concat(
        F.array(F.lit(0)), prefix_scan(spans["end"], F.greatest)
    )
    rewritten = let(
        encode_utf32(text),
        lambda encoded: let(
            running_max_ends, lambda prev_ends: build_text(encoded, prev_ends)
        ),
    )
    return F.when(F.size(spans) > 0, rewritten).otherwise(text)
