"""A tweet table that grows by one day of collected lines at a time.

The table is partitioned by the day a tweet was written and, below it, by the load
that brought it.  A load only writes folders of its own: tweets that arrive late add
a folder to an earlier day and touch none of its rows, and repeating a load replaces
what that load had written by the same rows.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.tweets import event_day, first_copies, parse_tweets
from ..session import fresh_dir
from ..sinks.guard import path_exists
from ..sources.tables import table

COLUMNS = ["tweet_id", "user_id", "created_at", "lang", "text"]


def _of_day(lines: DataFrame, day: datetime.date) -> DataFrame:
    """Lines received on a UTC day; the bounds are literals, so they reach the scan."""
    start = int(datetime.datetime(day.year, day.month, day.day, tzinfo=datetime.timezone.utc).timestamp() * 1_000_000)
    received = F.col("received_at")
    return lines.where((received >= F.timestamp_micros(F.lit(start))) & (received < F.timestamp_micros(F.lit(start + 86_400_000_000))))


def load_day(lines: DataFrame, table_path: str, day: datetime.date) -> None:
    """Add the tweets received on ``day`` that no earlier day's load brought.

    Days are loaded in order.  A tweet id keeps the row of its smallest ``line_id``
    among the lines of the first day that has it.
    """
    spark = lines.sparkSession
    new = first_copies(parse_tweets(_of_day(lines, day), COLUMNS).where("created_at is not null"))
    if path_exists(spark, table_path):
        known = read_table(spark, table_path).where(F.col("load_day") < F.lit(day)).select("tweet_id")
        new = new.join(known, "tweet_id", "left_anti")
    rows = new.select(*COLUMNS, "line_id", event_day("created_at").alias("event_day"), F.lit(day).alias("load_day"))
    # Each day's rows go to few tasks, and with them to few files.
    rows.repartition("event_day").write.partitionBy("event_day", "load_day").option(
        "partitionOverwriteMode", "dynamic").mode("overwrite").parquet(table_path)


def read_table(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.schema("tweet_id bigint, user_id bigint, created_at timestamp, lang string, text string, line_id bigint, "
                             "event_day date, load_day date").parquet(table_path)


def load_report(lines: DataFrame, tweets: DataFrame) -> DataFrame:
    """What each load brought: its lines, new tweets, repeated tweets and other lines.

    ``late`` counts new tweets written before the day of the load, ``days`` the days
    on which its new tweets were written.
    """
    timed = parse_tweets(lines, ["created_at"], ("received_at",)).where("created_at is not null")
    held = timed.groupBy(event_day("received_at").alias("load_day")).agg(F.count(F.lit(1)).alias("_tweets"))
    new = tweets.groupBy("load_day").agg(F.count(F.lit(1)).alias("new_tweets"), F.count_if(F.col("event_day") < F.col("load_day")).alias("late"),
                                         F.countDistinct("event_day").alias("days"))
    every = lines.groupBy(event_day("received_at").alias("load_day")).agg(F.count(F.lit(1)).alias("lines"))
    out = every.join(held, "load_day", "left").join(new, "load_day", "left").na.fill(0)
    return out.select("load_day", "lines", "new_tweets", (F.col("_tweets") - F.col("new_tweets")).alias("repeated"),
                      (F.col("lines") - F.col("_tweets")).alias("other"), "late", "days")


def load_all_days(lines: DataFrame, table_path: str) -> None:
    """Load every day on which lines were received, earliest first."""
    days = lines.select(event_day("received_at").alias("day")).distinct().orderBy("day")
    for row in days.collect():  # one row a day
        load_day(lines, table_path, row.day)


def daily_tweet_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the collected lines day by day into a new tweet table, and report every load."""
    lines = table(spark, data_dir, "tweet_lines")
    path = fresh_dir(spark, "tweets-by-day")
    load_all_days(lines, path)
    return load_report(lines, read_table(spark, path))
