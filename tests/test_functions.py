"""Tests comparing text expressions with Python reference implementations on generated input."""

import random
import re

from pyspark.sql import functions as F

from cohortlens.functions import csv_text
from cohortlens.functions.text import strip
from cohortlens.runtime import create_local_df

# Python also strips these four separators, which Unicode doesn't classify as whitespace.
SEPARATORS = "\x1c\x1d\x1e\x1f"


def evaluate(spark, texts, *functions) -> list[tuple]:
    df = create_local_df(spark, zip(texts), "text string")
    return df.select(
        "text", *(function(F.col("text")) for function in functions)
    ).collect()


def random_strings(alphabet: str) -> set[str]:
    rng = random.Random(0)
    return {"".join(rng.choices(alphabet, k=rng.randrange(10))) for _ in range(4000)}


def reference_parse_fields(line: str) -> list[str] | None:
    """Parse a CSV line into fields with a state machine. Return None if its quoting is invalid."""
    fields, state = [""], "start"
    for character in line:
        if state == "quoted" and character == '"':
            state = "closed"
        elif state != "quoted" and character == ",":
            fields.append("")
            state = "start"
        elif state == "start" and character == '"':
            state = "quoted"
        elif state == "closed" and character != '"':
            return None
        else:
            fields[-1] += character
            state = "quoted" if state in ("quoted", "closed") else "plain"
    return None if state == "quoted" else fields


def test_strip_removes_exactly_unicode_whitespace(spark):
    characters = [chr(code) for code in range(0x3100)] + [
        "\N{ZERO WIDTH NO-BREAK SPACE}"
    ]
    whitespace = "".join(c for c in characters if c.isspace() and c not in SEPARATORS)
    texts = [
        "",
        whitespace,
        *(fmt.format(c) for c in characters for fmt in ("{}a b", "a b{}")),
    ]
    for text, stripped in evaluate(spark, texts, strip):
        assert stripped == text.strip(whitespace)


def test_split_fields_matches_reference_parser(spark):
    lines = random_strings('"",, é\r')
    for line, is_valid, fields in evaluate(
        spark, lines, csv_text.is_well_quoted, csv_text.split_fields
    ):
        assert (fields if is_valid else None) == reference_parse_fields(line)


def test_chunking_is_lossless_and_first_non_empty_line_is_found(spark):
    for text, chunks, first_line in evaluate(
        spark,
        random_strings("a\n\n\r\N{LINE SEPARATOR}"),
        lambda text: csv_text.split_chunks(text, 2),
        lambda text: F.struct(*csv_text.get_first_line(text)),
    ):
        assert "".join(chunks) == text
        assert all(
            chunk.count("\n") == 2 and chunk.endswith("\n") for chunk in chunks[:-1]
        )
        non_empty_lines = [
            line for line in enumerate(re.split("\r?\n", text), start=1) if line[1]
        ]
        assert (
            tuple(first_line) == non_empty_lines[0]
            if non_empty_lines
            else first_line[1] == ""
        )
