"""Word tokenizers as JVM-side column expressions.

A word is a maximal run of letters of a minimum length.  The default is three
or more ASCII letters, so digits, underscores, apostrophes and accented
letters all end a word ('don't' gives 'don', 'café' gives 'caf').  Case is kept
unless a caller lower-cases the words afterwards; lower-casing happens after
extraction so that a non-ASCII letter whose lower case is ASCII can never join
two runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Three or more ASCII letters; the same tokens as ``\p{Alpha}{3,}`` without flags.
ASCII_WORD = "[A-Za-z]{3,}"

#: Three or more letters of any script (Unicode general category L).
UNICODE_WORD = "\\p{L}{3,}"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def words(text, pattern: str = ASCII_WORD, lower: bool = False) -> Column:
    """Array of the words of ``text`` in order; an empty array for null text."""
    found = F.regexp_extract_all(F.coalesce(_col(text), F.lit("")), F.lit(pattern), 0)
    if lower:
        found = F.transform(found, lambda w: F.lower(w))
    return found


def tokenize(df: DataFrame, text: str = "value", pattern: str = ASCII_WORD,
             lower: bool = False, keep: list[str] | tuple = (), with_pos: bool = False) -> DataFrame:
    """One row per word occurrence: ``keep`` columns, optional ``pos``, ``word``.

    ``pos`` is the 0-based position of the word among its line's words.  Lines
    without words give no rows.
    """
    arr = words(text, pattern, lower)
    if with_pos:
        return df.select(*keep, F.posexplode(arr).alias("pos", "word"))
    return df.select(*keep, F.explode(arr).alias("word"))
