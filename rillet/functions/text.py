"""Column expressions over text: words, hashtags, lengths and byte decoding.

All of them are built-in Spark expressions, so they run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def code_points(text: str | Column) -> Column:
    """Length in Unicode code points: an emoji counts 1, a newline counts 1."""
    return F.length(_col(text))


def words(text: str | Column) -> Column:
    """Split on each single space after removing trailing spaces.

    Doubled spaces give empty inner words and a leading space a leading empty word;
    newlines are not separators. A text of spaces only has no words, an empty text has
    one empty word, and a null text gives null.
    """
    t = _col(text)
    trimmed = F.rtrim(t)
    return (F.when((t != F.lit("")) & (trimmed == F.lit("")), F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ", -1)))


def hashtags(text: str | Column) -> Column:
    """The words of ``text`` that start with '#', as written (case and punctuation kept)."""
    return F.filter(words(text), lambda w: w.startswith("#"))


def utf8_text(data: str | Column) -> Column:
    """Bytes read as UTF-8 text; each invalid sequence becomes U+FFFD. Null stays null."""
    return F.make_valid_utf8(_col(data).cast("string"))


def is_utf8(data: str | Column) -> Column:
    """True when the bytes are valid UTF-8."""
    return F.is_valid_utf8(_col(data).cast("string"))


def full_upper(text: str | Column) -> Column:
    """Unicode full upper case (so 'ß' becomes 'SS'); other characters are unchanged."""
    return F.upper(_col(text))
