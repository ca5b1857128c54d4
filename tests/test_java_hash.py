"""Java String.hashCode shards, never negative."""

import pytest
from hypothesis import given, settings, strategies as st

from wordmill.functions.java_hash import java_hash_shard, java_string_hash


def java_hash(s: str) -> int:
    h = 0
    b = s.encode("utf-16-be")
    for i in range(0, len(b), 2):
        h = (31 * h + int.from_bytes(b[i:i + 2], "big")) & 0xFFFFFFFF
    return h - (1 << 32) if h >= (1 << 31) else h


@pytest.mark.parametrize("key,h,shard4", [
    ("hello", 99162322, 2), ("text", 3556653, 1), ("analytics", -1693017210, 2),
    ("Hadoop", -2140997563, 1), ("polygenelubricants", -2147483648, 0), ("", 0, 0),
])
def test_known_hashes(spark, key, h, shard4):
    df = spark.createDataFrame([(key,)], "key string")
    r = df.select(java_string_hash("key").alias("h"), java_hash_shard("key", 4).alias("s")).first()
    assert (r.h, r.s) == (h, shard4)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(max_size=12), min_size=1, max_size=20))
def test_matches_java_rule(spark, keys):
    df = spark.createDataFrame([(k,) for k in keys], "key string")
    for r in df.select("key", java_string_hash("key").alias("h"), java_hash_shard("key", 7).alias("s")).collect():
        assert r.h == java_hash(r.key)
        assert r.s == java_hash(r.key) % 7


def test_characters_beyond_the_basic_plane(spark):
    df = spark.createDataFrame([("a😀b",)], "key string")
    assert df.select(java_string_hash("key")).first()[0] == java_hash("a😀b")
