"""Column expressions for cleaning and encoding categorical strings."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode White_Space property. Spark's trim removes only spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace.

    Trimming by character set is slow, so it is skipped if the first and last bytes are visible ASCII.
    """
    starts_visible, ends_visible = (
        F.substring(text.cast("binary"), pos, 1).between(b"!", b"~") for pos in (1, -1)
    )
    return F.when(starts_visible & ends_visible, text).otherwise(
        F.btrim(text, F.lit(WHITE_SPACE))
    )


def ordinal_encode(text: Column, levels: Sequence[str]) -> Column:
    """Return the zero-based index of ``text`` in ``levels``, or null if it is null or not listed."""
    codes = F.map_from_arrays(F.lit(list(levels)), F.lit(list(range(len(levels)))))
    return F.try_element_at(codes, text)


def join_sorted_names(names: Column) -> Column:
    """Sort an array of names by code point and join them with commas."""
    return F.array_join(F.sort_array(names), ",")
