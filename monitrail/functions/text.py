"""Text column expressions: case-insensitive keys, id-list wrapping, identifier checks."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def fold(col: Column | str) -> Column:
    """Comparison key of warehouse text: trailing spaces removed, lower-cased.

    The warehouse compares text case-insensitively and ignores trailing spaces, while leading
    spaces and accents still count. ``fold`` reproduces that as a plain column so that equality,
    ``isin`` and grouping on it behave like the warehouse's collation.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.rtrim(c))


def folded_literals(values: Iterable[str]) -> list[str]:
    """Apply fold() to Python literals (trailing spaces only, as ``rtrim`` does)."""
    return sorted({v.rstrip(" ").lower() for v in values})


def in_folded(col: Column | str, values: Iterable[str]) -> Column:
    """fold(col) is one of the folded values; NULL never matches."""
    return fold(col).isin(folded_literals(values))


def text_order_key(col: Column | str) -> Column:
    """Sort key that orders text by fold() first and by exact bytes to break ties."""
    c = F.col(col) if isinstance(col, str) else col
    return F.struct(fold(c).alias("k"), c.alias("v"))


def wrap_id(col: Column | str) -> Column:
    """Id-list line of a value: ``('value')``, the value kept exactly as stored."""
    c = F.col(col) if isinstance(col, str) else col
    return F.concat(F.lit("('"), c, F.lit("')"))


def unwrap_id(col: Column | str) -> Column:
    """Inverse of wrap_id: drop the first two and the last two characters."""
    c = F.col(col) if isinstance(col, str) else col
    return c.substr(F.lit(3), F.length(c) - F.lit(4))


def has_digit(col: Column | str, pattern: str = "[0-9]") -> Column:
    """True when the text contains the pattern (by default one ASCII digit)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.rlike(pattern)


def squeeze_key(col: Column | str) -> Column:
    """Spelling key that ignores all white space and case, for finding typing variants."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.regexp_replace(c, r"\s+", ""))


def utf8_text(col: Column | str) -> Column:
    """File bytes as UTF-8 text, each invalid byte sequence replaced by U+FFFD (never an error)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.make_valid_utf8(c.cast("string"))
