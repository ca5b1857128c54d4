"""Strict classification of raw stream lines and tweet de-duplication."""

import json

import pytest
from pyspark.sql import functions as F

from wordmill.functions.tweets import classify, parse_tweets, tweets

# Lines made up for the test: a tweet, notices and broken or odd lines.
TWEET = '{"id": 5, "user": {"id": 9, "screen_name": "Ann"}, "text": "Hi #Tag #tag", "timestamp_ms": "1796086901283", "entities": {"hashtags": [{"text": "Tag"}, {"text": "tag"}], "user_mentions": [{"id": 3}, {"id": 3}], "urls": []}}'
CASES = [
    (TWEET, "tweet", 5),
    ('{"delete":{"status":{"id":77,"user_id":1}}}', "delete", 77),
    ('{"limit":{"track":3}}', "limit", None),
    ('{"limit":null}', "limit", None),
    ('{"id": "5", "user": {"id": 9}}', "other_json", None),
    ('{"id": 5.0, "user": {"id": 9}}', "other_json", None),
    ('{"id": 5, "user": 9}', "other_json", None),
    ('[{"id": 5, "user": {"id": 9}}]', "other_json", None),
    ("12", "other_json", None), ("null", "other_json", None), ('"s"', "other_json", None),
    ("", "blank", None), ("   ", "blank", None), (" \t", "blank", None),
    ('{"id": 5, "user": {"id": 9}} trailing', "malformed", None),
    ("{'id': 5, 'user': {'id': 9}}", "malformed", None),
    ('{id: 5, "user": {"id": 9}}', "malformed", None),
    ('{"id": 5, "user": {"id": 9}, "x": NaN}', "malformed", None),
    ('{"id": 05, "user": {"id": 9}}', "malformed", None),
    ('{"id": 5, "user": {"id": 9},}', "malformed", None),
    ('{"created_at": "Tue Dec 29 00:39', "malformed", None),
    ("<html>error</html>", "malformed", None),
]


@pytest.mark.parametrize("line,kind,tid", CASES)
def test_classify(spark, line, kind, tid):
    df = spark.createDataFrame([(line,)], "value string")
    c = df.select(classify("value").alias("c")).first().c
    assert (c.kind, c.tweet_id) == (kind, tid)


def _python_kind(v):
    if v.strip() == "":
        return "blank"
    try:
        o = json.loads(v)
    except ValueError:
        return "malformed"
    isint = lambda x: isinstance(x, int) and not isinstance(x, bool)
    if isinstance(o, dict) and isint(o.get("id")) and isinstance(o.get("user"), dict) and isint(o["user"].get("id")):
        return "tweet"
    if isinstance(o, dict) and isinstance(o.get("delete"), dict) and isinstance(o["delete"].get("status"), dict) \
            and "id" in o["delete"]["status"]:
        return "delete"
    if isinstance(o, dict) and "limit" in o:
        return "limit"
    return "other_json"


def test_classify_matches_strict_python_json_on_odd_table(spark, data_root):
    df = spark.read.parquet(f"{data_root}/odd/tweet_lines.parquet")
    rows = df.select("value", classify("value")["kind"].alias("k")).collect()
    bad = [r.value for r in rows if _python_kind(r.value) != r.k]
    assert not bad, bad[:3]


def test_tweet_fields_and_first_copy(spark):
    later = TWEET.replace('"Ann"', '"Later"')
    df = spark.createDataFrame([(2, later), (1, TWEET), (3, "junk")], "line_id long, value string")
    t = tweets(df, ["screen_name", "hashtags", "mention_ids", "created_at", "text"]).collect()
    assert len(t) == 1
    r = t[0]
    assert (r.tweet_id, r.user_id, r.line_id, r.screen_name) == (5, 9, 1, "Ann")
    assert r.hashtags == ["tag"] and r.mention_ids == [3] and r.text == "Hi #Tag #tag"
    assert r.created_at.year == 2026


def test_non_string_text_is_null(spark):
    df = spark.createDataFrame([(1, '{"id": 1, "user": {"id": 2}, "text": 12}')], "line_id long, value string")
    assert parse_tweets(df, ["text"]).first().text is None


def test_buckets_are_utc_in_any_session_zone(spark):
    from wordmill.functions.tweets import event_day, event_hour

    df = spark.createDataFrame([(1796086901283,)], "ms long").select(F.timestamp_millis("ms").alias("ts"))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        r = df.select(event_day("ts").alias("d"), F.unix_micros(event_hour("ts")).alias("h")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert str(r.d) == "2026-12-01"
    assert r.h == 1796086901283 // 3_600_000 * 3_600_000_000


def test_vocabulary_growth_keeps_days_without_words(spark):
    from wordmill.plans.tweet_reports import vocabulary_growth

    # Made-up tweets on two days; the second day's tweet has no words.
    rows = [(1, '{"id": 1, "user": {"id": 1}, "text": "alpha beta", "timestamp_ms": "1796086901283"}'),
            (2, '{"id": 2, "user": {"id": 1}, "text": "12 34", "timestamp_ms": "1796186901283"}'),
            (3, '{"id": 3, "user": {"id": 1}, "text": "beta gamma", "timestamp_ms": "1796286901283"}')]
    lines = spark.createDataFrame(rows, "line_id long, value string")
    got = [(str(r.day), r.new_words, r.vocabulary) for r in vocabulary_growth(lines).orderBy("day").collect()]
    assert got == [("2026-12-01", 2, 2), ("2026-12-02", 0, 2), ("2026-12-03", 1, 3)]
