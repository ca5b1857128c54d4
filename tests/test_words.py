"""Tokenizer rules: ASCII letter runs of three or more, order kept."""

import pytest

from wordmill.functions.words import UNICODE_WORD, tokenize, words
from wordmill.operators.aggregate import word_count

CASES = [
    ("a an the The THE", ["the", "The", "THE"]),
    ("don't re-enter abc123def foo_bar", ["don", "enter", "abc", "def", "foo", "bar"]),
    ("café naïve Straße über", ["caf", "Stra", "ber"]),
    ("http://t.co/xyz #tag @user", ["http", "xyz", "tag", "user"]),
    ('{"text":"one\\ntwo"}', ["text", "one", "ntwo"]),
    ("ab\ncd", []),
    ("", []),
    (None, []),
]


@pytest.mark.parametrize("text,expected", CASES)
def test_ascii_words(spark, text, expected):
    df = spark.createDataFrame([(text,)], "value string")
    assert df.select(words("value")).first()[0] == expected


def test_json_line_counts_keys_as_words(spark):
    df = spark.createDataFrame([('{"text": "hello"}',)], "value string")
    rows = tokenize(df, with_pos=True).collect()
    assert [(r.pos, r.word) for r in rows] == [(0, "text"), (1, "hello")]


def test_lower_after_extraction(spark):
    # The Kelvin sign lower-cases to an ASCII 'k'; it must not join a word.
    df = spark.createDataFrame([("Kab The",)], "value string")
    assert df.select(words("value", lower=True)).first()[0] == ["the"]


def test_unicode_words(spark):
    df = spark.createDataFrame([("café Straße привет ab 日本語 x1yz",)], "value string")
    assert df.select(words("value", UNICODE_WORD)).first()[0] == ["café", "Straße", "привет", "日本語"]


def test_word_count_totals(spark):
    rows = [("the cat and the hat",), ("The CAT",), ("",), (None,)]
    df = spark.createDataFrame(rows, "value string")
    got = {r.word: r.cnt for r in word_count(df).collect()}
    assert got == {"the": 2, "cat": 1, "and": 1, "hat": 1, "The": 1, "CAT": 1}
