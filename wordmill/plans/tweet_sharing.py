"""A copy of the tweets that can be shared, and the keys to it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.tweets import tweets
from ..operators.graph import cut_lineage
from ..operators.running import running_sums
from ..session import fresh_dir
from ..sources.tables import table


def _numbered(df: DataFrame, order: str, number: str) -> DataFrame:
    return running_sums(df, [order], {number: F.lit(1)}).withColumn(number, F.col(number) + 1)


def write_shareable_tweets(lines: DataFrame, shared_path: str, keys_path: str) -> None:
    """Write tweets with plain numbers for ids and without the names of accounts.

    Tweets are numbered by id, accounts by their first tweet.  A reply has the number
    of the tweet that it answers, if that is in the data.  In the text, ``@user`` stands
    for every ``@name``.  The tables ``tweets`` and ``accounts`` below ``keys_path`` lead
    from the numbers back to the ids.
    """
    rows = cut_lineage(tweets(lines, ["text", "in_reply_to_status_id"]))
    numbers = cut_lineage(_numbered(rows.select("tweet_id", "user_id"), "tweet_id", "tweet_no"))
    firsts = numbers.groupBy("user_id").agg(F.min("tweet_no").alias("first_no"))
    accounts = cut_lineage(_numbered(firsts, "first_no", "account_no").select("account_no", "user_id"))
    numbers.select("tweet_no", "tweet_id").write.parquet(f"{keys_path}/tweets")
    accounts.write.parquet(f"{keys_path}/accounts")
    answered = numbers.select(F.col("tweet_id").alias("in_reply_to_status_id"), F.col("tweet_no").alias("reply_to_no"))
    # Only replies look for their tweet; the many tweets without one would meet in one task.
    replies = rows.where("in_reply_to_status_id is not null").select("tweet_id", "in_reply_to_status_id").join(answered, "in_reply_to_status_id")
    known = numbers.join(accounts, "user_id").select("tweet_id", "tweet_no", "account_no").join(replies.select("tweet_id", "reply_to_no"), "tweet_id", "left")
    text = F.regexp_replace("text", "@[A-Za-z0-9_]+", "@user")
    rows.join(known, "tweet_id").select("tweet_no", "account_no", "reply_to_no", text.alias("text")).write.parquet(shared_path)


def shareable_tweets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the shareable copy and its keys to folders of their own, and return the copy."""
    shared = fresh_dir(spark, "shareable-tweets")
    write_shareable_tweets(table(spark, data_dir, "tweet_lines"), shared, fresh_dir(spark, "tweet-keys"))
    return spark.read.parquet(shared)
