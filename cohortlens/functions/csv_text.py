"""Column expressions for strict CSV parsing.

Spark's CSV reader silently repairs malformed quoting and does not track line numbers. These
expressions make it possible to account for every input line.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_FIRST_LINE = r"\A((?:\r?\n)*+)([^\n]*?)(?:\r?\n|\z)"

# These patterns expect a line with a comma appended. Possessive quantifiers keep matching time
# linear in the line length.
_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD = rf"({_QUOTED}|[^,]*+),"
_WELL_QUOTED_LINE = rf'\A(?:(?:{_QUOTED}|(?!")[^,]*+),)*+\z'


def strip_bom(text: Column) -> Column:
    return F.when(text.startswith("\ufeff"), F.substr(text, F.lit(2))).otherwise(text)


def split_lines(text: Column) -> Column:
    """Split ``text`` on LF or CRLF, keeping empty lines."""
    return F.split(text, r"\r?\n")


def split_chunks(text: Column, lines_per_chunk: int) -> Column:
    """Split ``text`` into chunks of ``lines_per_chunk`` lines. The last chunk may be shorter."""
    return F.regexp_extract_all(
        text, F.lit(rf"(?:[^\n]*+\n|[^\n]++){{1,{lines_per_chunk}}}+"), 0
    )


def get_first_line(text: Column) -> tuple[Column, Column]:
    """Return the first non-empty line's 1-based number and its text ('' if there is none)."""
    leading_newlines, line = (
        F.regexp_extract(text, _FIRST_LINE, group) for group in (1, 2)
    )
    return F.size(split_lines(leading_newlines)), line


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields. Fields with malformed quoting are left unchanged."""
    quoted_fields = F.regexp_extract_all(_append_delimiter(line), F.lit(_FIELD), 1)
    return F.when(line.contains('"'), F.transform(quoted_fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def is_well_quoted(line: Column) -> Column:
    """Check that every quoted field closes immediately before a comma or the end of the line."""
    return ~line.contains('"') | _append_delimiter(line).rlike(_WELL_QUOTED_LINE)


def _append_delimiter(line: Column) -> Column:
    return F.concat(line, F.lit(","))


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.rlike(rf"\A{_QUOTED}\z"), unquoted).otherwise(field)
