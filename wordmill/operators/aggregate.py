"""Sums and word counts.

Spark plans every aggregation here in two phases: a partial aggregate inside
each map task (the combiner) and a final one after the shuffle on the key.
A hot key therefore costs one partial row per task, not one row per record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.json_text import json_text
from ..functions.words import ASCII_WORD, words


def sum_by_key(df: DataFrame, key: str = "key", value: str = "value",
               total: str = "total", count: str | None = None) -> DataFrame:
    """64-bit sum of ``value`` per ``key``; sums never wrap at 32 bits."""
    aggs = [F.sum(F.col(value).cast("bigint")).alias(total)]
    if count:
        aggs.append(F.count(F.lit(1)).alias(count))
    return df.groupBy(key).agg(*aggs)


def word_count(df: DataFrame, text: str = "value", pattern: str = ASCII_WORD,
               lower: bool = False, by: list[str] | tuple = (), cnt: str = "cnt") -> DataFrame:
    """Occurrences of each word of ``text``, optionally per ``by`` columns."""
    tokens = df.select(*by, F.explode(words(text, pattern, lower)).alias("word"))
    return tokens.groupBy(*by, "word").agg(F.count(F.lit(1)).alias(cnt))


def extract_json_text(df: DataFrame, col: str = "value", field: str = "text", out: str = "text") -> DataFrame:
    """``df`` with ``out`` = the top-level ``field`` of each JSON line, ``""`` when unusable."""
    return df.withColumn(out, json_text(col, field))


def json_word_count(df: DataFrame, col: str = "value", field: str = "text", cnt: str = "cnt") -> DataFrame:
    """Word counts of the ``field`` of JSON lines only, leaving keys and other fields out."""
    return word_count(df.select(json_text(col, field).alias("_text")), "_text", cnt=cnt)
