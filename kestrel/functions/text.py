"""Splitting and number parsing with the exact rules the text jobs rely on."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str

# An optional sign followed by decimal digits: the only text read as an integer.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# A decimal number, optionally signed, with an optional fraction and exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


#: All characters that Unicode counts as white space.
WHITE_SPACE = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(
    map(chr, range(0x2000, 0x200B)))


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def stripped(text: ColumnLike) -> Column:
    """Text without surrounding white space of any kind; ``trim`` alone takes off spaces only."""
    return F.btrim(_col(text), F.lit(WHITE_SPACE))


def split_keep_inner(text: ColumnLike, delimiter: str) -> Column:
    """Split on a one-character delimiter, keeping leading and inner empty pieces.

    Trailing empty pieces are dropped, the empty string gives ``[""]`` and a text
    made only of delimiters gives ``[]``.  This is the classic Java ``split`` rule
    that line-oriented jobs were written against; Spark's own ``split`` keeps
    trailing empties, so those are trimmed off before splitting.  Null gives null.
    """
    if len(delimiter) != 1:
        raise ValueError("delimiter must be one character")
    c = _col(text)
    stripped = F.rtrim(c, F.lit(delimiter))
    return (F.when(c == F.lit(""), F.array(F.lit("")))
            .when(stripped == F.lit(""), F.array().cast("array<string>"))
            .otherwise(F.split(stripped, re.escape(delimiter), -1)))


def strict_int(text: ColumnLike) -> Column:
    """Text as a 32-bit integer: optional sign and digits only, else null.

    Spark's cast trims white space and would read ``" 1"`` as 1; the pattern
    guard rejects it, and ``try_cast`` turns overflow into null.
    """
    c = _col(text)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("int"))


def strict_long(text: ColumnLike) -> Column:
    """Text as a 64-bit integer: optional sign and digits only, else null."""
    c = _col(text)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("bigint"))


def lenient_double(text: ColumnLike) -> Column:
    """Text read as a decimal number with surrounding white space ignored.

    Anything that is not a decimal number (``"x"``, ``""``) and null give null and
    never raise, whatever the ANSI setting.
    """
    c = stripped(text)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def field_count(text: ColumnLike, delimiter: str) -> Column:
    """Number of pieces :func:`split_keep_inner` would give, without splitting.

    The empty string is one piece, a text of delimiters only is none, anything
    else is one more than its delimiters once trailing delimiters are trimmed.
    Cheap enough to be repeated where the optimizer copies it into filters.
    """
    c = _col(text)
    r = F.rtrim(c, F.lit(delimiter))
    inner = F.length(r) - F.length(F.replace(r, F.lit(delimiter), F.lit("")))
    return (F.when(c == F.lit(""), F.lit(1)).when(r == F.lit(""), F.lit(0))
            .otherwise(inner + F.lit(1)))


def nth_field(text: ColumnLike, delimiter: str, index: int, checked: bool = True) -> Column:
    """Piece ``index`` (0-based) of :func:`split_keep_inner`, null past the last piece.

    With ``checked=False`` the piece count is not tested: use it where a filter
    on :func:`field_count` already guarantees the piece exists, which saves a
    count per field.
    """
    c = _col(text)
    r = F.rtrim(c, F.lit(delimiter))
    piece = F.substring_index(F.substring_index(r, delimiter, index + 1), delimiter, -1)
    if not checked:
        return piece
    return F.when(field_count(c, delimiter) > F.lit(index), piece)
