"""The nested tweet stream as flat tables for SQL users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.tweets import tweets
from ..operators.graph import cut_lineage
from ..session import fresh_dir
from ..sources.tables import table

#: Tables of the entries of a tweet's lists: the list, and the table's names for an entry's fields.
ENTRY_TABLES = {
    "hashtags": ("hashtag_entries", {"text": "tag"}),
    "mentions": ("mention_entries", {"id": "mentioned_id", "screen_name": "screen_name"}),
    "links": ("url_entries", {"expanded_url": "url"}),
}
TWEET_COLUMNS = ["tweet_id", "user_id", "created_at", "lang", "source", "in_reply_to_status_id", "retweeted_id", "text"]


def write_tweet_tables(lines: DataFrame, root: str) -> None:
    """Write ``tweets``, ``accounts``, ``hashtags``, ``mentions`` and ``links`` below ``root``.

    Each tweet id counts once, from its first line.  Entries keep their tweet's id
    and their place in its list, from 0.  An account has the name and follower count
    of its tweet with the largest id.  Tables of an earlier run are replaced.
    """
    lists = [column for column, _ in ENTRY_TABLES.values()]
    parsed = cut_lineage(tweets(lines, [*TWEET_COLUMNS, "screen_name", "followers_count", *lists]))
    save = lambda df, name: df.write.mode("overwrite").parquet(f"{root}/{name}")
    save(parsed.select(*TWEET_COLUMNS), "tweets")
    latest = lambda column: F.max_by(column, "tweet_id").alias(column)
    save(parsed.groupBy("user_id").agg(latest("screen_name"), latest("followers_count"), F.count(F.lit(1)).alias("tweets")), "accounts")
    for name, (column, fields) in ENTRY_TABLES.items():
        entries = parsed.select("tweet_id", F.posexplode(column).alias("place", "entry")).where("entry is not null")
        save(entries.select("tweet_id", "place", *[F.col(f"entry.{f}").alias(to) for f, to in fields.items()]), name)


def check_tweet_tables(spark: SparkSession, root: str) -> DataFrame:
    """table_name, n_rows, tweets, unmatched: size of each table, and mentions of accounts without tweets."""
    read = lambda name: spark.read.parquet(f"{root}/{name}")
    # Mentions are counted for each account before the join, so a much mentioned one is a single row.
    mentioned = read("mentions").groupBy("mentioned_id").agg(F.count(F.lit(1)).alias("n"))
    strangers = mentioned.join(read("accounts").select(F.col("user_id").alias("mentioned_id")), "mentioned_id", "left_anti")
    unmatched = {"mentions": strangers.agg(F.sum("n")).first()[0] or 0}

    def report(name: str, tweets: F.Column) -> DataFrame:
        return read(name).agg(F.count(F.lit(1)).alias("n_rows"), tweets.alias("tweets")).select(
            F.lit(name).alias("table_name"), "n_rows", "tweets", F.lit(unmatched.get(name, 0)).cast("bigint").alias("unmatched"))

    out = report("tweets", F.count(F.lit(1))).unionByName(report("accounts", F.coalesce(F.sum("tweets"), F.lit(0))))
    for name in ENTRY_TABLES:
        out = out.unionByName(report(name, F.countDistinct("tweet_id")))
    return out


def tweet_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the collected tweets as five flat tables and report whether they fit together."""
    root = fresh_dir(spark, "tweet-tables")
    write_tweet_tables(table(spark, data_dir, "tweet_lines"), root)
    return check_tweet_tables(spark, root)
