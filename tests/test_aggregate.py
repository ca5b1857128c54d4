"""Sums by key and word counts."""

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from wordmill.functions.words import words
from wordmill.operators.aggregate import sum_by_key, word_count


def test_sum_not_count(spark):
    df = spark.createDataFrame([("hello", 1), ("hello", 2), ("hello", 3)], "key string, value int")
    assert [tuple(r) for r in sum_by_key(df, count="n").collect()] == [("hello", 6, 3)]


def test_sum_does_not_wrap(spark):
    df = spark.createDataFrame([("a", 2147483647), ("a", 1), ("b", -5), ("b", 0)], "key string, value int")
    got = {r.key: r.total for r in sum_by_key(df).collect()}
    assert got == {"a": 2147483648, "b": -5}


@settings(max_examples=15, deadline=None)
@given(st.lists(st.text(alphabet="ab cDE'é\n", max_size=30), max_size=25), st.integers(1, 6))
def test_counts_add_up_and_ignore_partitioning(spark, texts, parts):
    df = spark.createDataFrame([(t,) for t in texts], "value string")
    tokens = df.select(F.size(words("value")).alias("n")).agg(F.sum("n")).first()[0] or 0
    a = {r.word: r.cnt for r in word_count(df).collect()}
    b = {r.word: r.cnt for r in word_count(df.repartition(parts)).collect()}
    assert sum(a.values()) == tokens
    assert a == b


def test_json_word_count_leaves_keys_out(spark):
    from wordmill.operators.aggregate import json_word_count

    df = spark.createDataFrame([('{"text": "hello world", "user": "someone"}',), ("not json",)], "value string")
    assert sorted(tuple(r) for r in json_word_count(df).collect()) == [("hello", 1), ("world", 1)]


def test_shard_layout_places_by_rule(spark):
    from pyspark.sql import functions as F

    from wordmill.operators.layout import shard_by_key, sort_within_shards

    df = spark.createDataFrame([(k,) for k in ["b", "a", "C", "d", "e"]], "key string")
    placed = sort_within_shards(shard_by_key(df, "key", 3, F.length("key") + F.ascii("key")), "key")
    rows = placed.select("key", F.spark_partition_id().alias("p")).collect()
    assert all(r.p == (1 + ord(r.key)) % 3 for r in rows)
