"""Sessions, medians, the ranked vocabulary and the daily load, on small made-up tables."""

import datetime
import glob
import json
import random
import statistics

import pyarrow.parquet as pq
import pytest

from wordmill.operators.median import exact_medians
from wordmill.plans import tweet_load
from wordmill.plans.activity_reports import sessions
from wordmill.plans.corpus_reports import keyword_contexts, write_vocabulary

UTC = datetime.timezone.utc


@pytest.mark.parametrize("step", [1, 8, 1 << 16])
def test_medians_of_skewed_groups(spark, step):
    rng = random.Random(step)
    rows = [("hot", rng.randint(-50, 50)) for _ in range(901)] + [(str(i), rng.randint(-10**12, 10**12)) for i in range(40) for _ in range(i % 5 + 1)]
    rows += [("null", None), ("null", 4), (None, 1), (None, 2)]
    groups = {}
    for k, v in rows:
        if v is not None:
            groups.setdefault(k, []).append(v)
    got = exact_medians(spark.createDataFrame(rows, "k string, v long").repartition(4), "k", "v", step).collect()
    assert {r.k: (r.n, r.median) for r in got} == {k: (len(v), statistics.median(v)) for k, v in groups.items()}


def test_sessions_end_after_more_than_the_pause(spark):
    minute = 60_000
    times = [0, 30 * minute, 60 * minute + 1, 60 * minute + 1, 200 * minute, 229 * minute, 1440 * minute - 1, 1440 * minute + 1]
    rows = [(1, t) for t in times] + [(2, -minute), (2, minute)]
    df = spark.createDataFrame(rows, "user_id long, ms long").selectExpr("user_id", "timestamp_millis(ms) created_at").repartition(3)
    got = sorted((r.user_id, r.a, r.b, r.tweets) for r in sessions(df).selectExpr(
        "user_id", "unix_millis(started_at) a", "unix_millis(ended_at) b", "tweets").collect())
    assert got == [(1, 0, 30 * minute, 2), (1, 60 * minute + 1, 60 * minute + 1, 2), (1, 200 * minute, 229 * minute, 2),
                   (1, 1440 * minute - 1, 1440 * minute + 1, 2), (2, -minute, minute, 2)]


def test_vocabulary_is_written_in_order_of_rank(spark, scratch):
    rng = random.Random(1)
    words = [f"w{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(400)]
    lines = spark.createDataFrame([(" ".join(rng.choices(words, k=30)),) for _ in range(200)], "value string")
    write_vocabulary(lines, f"{scratch}/v")
    files = sorted(glob.glob(f"{scratch}/v/part-*.parquet"))
    ranks = [r for f in files for r in pq.ParquetFile(f).read(["rank"]).column("rank").to_pylist()]
    assert ranks == list(range(1, len(ranks) + 1)) and len(ranks) == len(set(words))
    last = spark.read.parquet(f"{scratch}/v").orderBy("rank").tail(1)[0]
    assert last.coverage == 1.0


def test_contexts_count_code_points(spark):
    lines = spark.createDataFrame([(1, "\U0001f600é Good-ish, goods good"), (2, None), (3, "good" + "x" * 3)], "line_id long, value string")
    keys = spark.createDataFrame([(" Good ",), ("GOOD",), ("é",), ("no good",), (None,)], "word string")
    got = [tuple(r) for r in keyword_contexts(lines, keys, 3).collect()]
    assert got == [(1, 4, "Good", "\U0001f600é ", "-is"), (1, 20, "good", "ds ", "")]


def _line(line_id, tweet, written, received):
    """A made-up tweet line; days count from 1 December."""
    at = datetime.datetime(2026, 12, written, 12, tzinfo=UTC)
    value = json.dumps({"id": tweet, "user": {"id": 1}, "timestamp_ms": str(int(at.timestamp() * 1000)), "text": f"line {line_id}"})
    return (line_id, value if tweet else "broken {", datetime.datetime(2026, 12, received, 23, 59, 59, tzinfo=UTC))


def test_late_tweets_and_repeated_loads(spark, scratch):
    lines = spark.createDataFrame(
        [_line(5, 10, 1, 1), _line(2, 10, 1, 1), _line(3, 11, 1, 1), _line(4, 0, 1, 1),
         _line(6, 10, 1, 2), _line(7, 12, 1, 2), _line(8, 13, 2, 2),
         _line(1, 13, 2, 3), _line(9, 14, 1, 3)], "line_id long, value string, received_at timestamp")
    path = f"{scratch}/tweets"

    def state():
        tweets = tweet_load.read_table(spark, path)
        table = sorted((r.tweet_id, r.line_id, r.event_day.day, r.load_day.day, r.text) for r in tweets.collect())
        return table, sorted((r.load_day.day, *r[1:]) for r in tweet_load.load_report(lines, tweets).collect())

    tweet_load.load_all_days(lines, path)
    table, report = state()
    assert table == [(10, 2, 1, 1, "line 2"), (11, 3, 1, 1, "line 3"), (12, 7, 1, 2, "line 7"), (13, 8, 2, 2, "line 8"), (14, 9, 1, 3, "line 9")]
    assert report == [(1, 4, 2, 1, 1, 0, 1), (2, 3, 2, 1, 0, 1, 2), (3, 2, 1, 1, 0, 1, 1)]
    for day in (2, 1, 3, 3):
        tweet_load.load_day(lines, path, datetime.date(2026, 12, day))
        assert state() == (table, report)
