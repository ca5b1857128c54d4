"""Misspellings, distances in graphs, groups of copied posts and flat tweet tables, on small made-up rows."""

import json

from wordmill.operators.graph import distances
from wordmill.plans.spelling import suggest_spellings
from wordmill.plans.tweet_tables import check_tweet_tables, write_tweet_tables


def test_each_kind_of_slip(spark):
    slips = ["lettr", "lettter", "lettar", "elttre", "letetr", "etter", "lettre", "letters", "xletter", "ltteer", "retteb"]
    rows = [("Letter " * 100,), (" ".join(slips),), ("letterletter x" + "y" * 100_000,), ("better " * 99,), (None,)]
    got = {r.word: (r.cnt, r.suggestion, r.suggestion_cnt) for r in suggest_spellings(spark.createDataFrame(rows, "value string")).collect()}
    near = ["lettr", "lettter", "lettar", "letetr", "etter", "lettre", "letters", "xletter"]
    assert got == {w: (1, "letter", 100) for w in near}


def test_more_frequent_word_wins_and_ties_go_to_the_smaller(spark):
    rows = [("cart " * 100 + "card " * 100 + "care " * 90 + "carx",)]
    got = suggest_spellings(spark.createDataFrame(rows, "value string")).collect()
    assert [tuple(r) for r in got] == [("carx", 1, "card", 100)]


def test_steps_over_loops_and_far_parts(spark):
    edges = [(1, 2), (2, 3), (3, 1), (4, 3), (4, 5), (5, 5), (8, 9), (2, 1)]
    found = distances(spark.createDataFrame(edges, "src long, dst long"), spark.createDataFrame([(1,)], "id long"))
    assert sorted(tuple(r) for r in found.collect()) == [(1, 0), (2, 1), (3, 1), (4, 2), (5, 3)]
    none = spark.createDataFrame([], "src long, dst long")
    assert distances(none, none.selectExpr("src id")).count() == 0


def _lines(spark, tweets):
    rows = [(i, json.dumps(t)) for i, t in enumerate(tweets)] + [(10_000, "{"), (10_001, None), (10_002, "")]
    return spark.createDataFrame(rows, "line_id long, value string")


def test_loading_again_replaces_the_tables(spark, scratch):
    tweets = [{"id": 1, "user": {"id": 7}, "entities": {"user_mentions": [{"id": 7}, {"id": 8}, {"screen_name": "x"}, None], "urls": None}},
              {"id": 2, "user": {"id": 7}, "entities": {"hashtags": [{"text": "a"}, {"text": "a"}]}}, {"id": 1, "user": {"id": 9}}]
    expected = [("accounts", 1, 2, 0), ("hashtags", 2, 1, 0), ("links", 0, 0, 0), ("mentions", 3, 1, 2), ("tweets", 2, 2, 0)]
    for _ in range(2):
        write_tweet_tables(_lines(spark, tweets), scratch)
        assert sorted(tuple(r) for r in check_tweet_tables(spark, scratch).collect()) == expected
