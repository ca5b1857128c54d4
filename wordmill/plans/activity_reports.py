"""When accounts write: sessions of activity, and how fast they answer others.

Both reports take only tweets with a time, one row per tweet id from its first
such line.  Neither gathers an account's tweets in one place, so an account that
writes a large part of all tweets is shared among tasks like the others: tweets are
first counted in short spans of time, and only the spans are put in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.tweets import first_copies, parse_tweets
from ..operators.graph import cut_lineage
from ..operators.median import exact_medians
from ..sources.tables import table


def timed_tweets(lines: DataFrame, columns=(), keep=()) -> DataFrame:
    """One row per tweet id with ``created_at``, from its first line that states a time."""
    rows = parse_tweets(lines, ["created_at", *columns], ("line_id", *keep))
    return first_copies(rows.where("created_at is not null"))


def sessions(tweets: DataFrame, pause_minutes: int = 30) -> DataFrame:
    """user_id, started_at, ended_at, tweets: runs of tweets without a longer pause.

    Time is cut into slots as long as the pause.  All tweets of one slot belong to
    one session, so each slot is one row, however many tweets it holds; a session is
    a run of slots in which no gap between two neighbours is too long.
    """
    pause = pause_minutes * 60_000_000
    at = F.unix_micros("created_at")
    slots = tweets.groupBy("user_id", F.floor(at / pause).alias("slot")).agg(
        F.min(at).alias("first"), F.max(at).alias("last"), F.count(F.lit(1)).alias("tweets"))
    by_time = Window.partitionBy("user_id").orderBy("slot")
    starts = F.coalesce(F.col("first") - F.lag("last").over(by_time) > pause, F.lit(True))
    numbered = slots.withColumn("_starts", starts.cast("int")).withColumn("_session", F.sum("_starts").over(by_time))
    return numbered.groupBy("user_id", "_session").agg(
        F.timestamp_micros(F.min("first")).alias("started_at"), F.timestamp_micros(F.max("last")).alias("ended_at"),
        F.sum("tweets").alias("tweets")).drop("_session")


def account_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions(timed_tweets(table(spark, data_dir, "tweet_lines")))


def response_times(tweets: DataFrame) -> DataFrame:
    """user_id, ms: time from another account's tweet to each answer, negative if clocks disagree."""
    asked = tweets.select(F.col("tweet_id").alias("in_reply_to_status_id"), F.col("user_id").alias("asker"),
                          F.unix_millis("created_at").alias("asked"))
    answers = tweets.where("in_reply_to_status_id is not null").join(asked, "in_reply_to_status_id").where("user_id <> asker")
    return answers.select("user_id", (F.unix_millis("created_at") - F.col("asked")).alias("ms"))


def reply_response_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """user_id, answers, median_seconds of each account that answered another."""
    tweets = cut_lineage(timed_tweets(table(spark, data_dir, "tweet_lines"), ["in_reply_to_status_id"]))
    medians = exact_medians(cut_lineage(response_times(tweets)), "user_id", "ms")
    return medians.select("user_id", F.col("n").alias("answers"), (F.col("median") / 1000).alias("median_seconds"))
