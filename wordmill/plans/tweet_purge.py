"""Stream files rewritten without the tweets that their authors deleted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.tweets import single_value
from ..operators.graph import cut_lineage
from ..session import fresh_dir
from ..sinks.tree import write_line_tree
from ..sources.tables import table

_IDS = "id: bigint, user: struct<id: bigint>, retweeted_status: struct<id: bigint>, `delete`: struct<status: struct<id: bigint>>"


def purge_deleted_tweets(lines: DataFrame, root: str) -> DataFrame:
    """Write every file of ``lines`` below ``root`` without deleted tweets and retweets of them.

    A delete notice counts wherever it stands, before or after the tweet.  Notices and
    lines that are no tweets stay.  Returns, for each file, the lines kept, the removed
    copies of deleted tweets, the removed retweets, and the bytes kept.
    """
    ids = cut_lineage(lines.select("line_id", "file_path", F.octet_length("value").alias("n_bytes"), single_value(F.col("value"), _IDS).alias("o")).select(
        "line_id", "file_path", "n_bytes", F.col("o.delete.status.id").alias("deleted_id"),
        F.when(F.col("o.user.id").isNotNull(), F.col("o.id")).alias("own"), F.col("o.retweeted_status.id").alias("retweeted")))
    deleted = ids.where("deleted_id is not null").select(F.col("deleted_id").alias("id")).distinct()
    named = ids.where("own is not null").select("line_id", F.explode(F.array(
        F.struct(F.col("own").alias("id"), F.lit(True).alias("own")), F.struct(F.col("retweeted").alias("id"), F.lit(False).alias("own")))).alias("n"))
    removed = cut_lineage(named.select("line_id", "n.*").where("id is not null").join(deleted, "id").groupBy("line_id").agg(F.max("own").alias("own")))
    write_line_tree(lines.join(removed, "line_id", "left_anti"), root, every_file=lines)
    kept = F.col("removed.own").isNull()
    return ids.alias("ids").join(removed.alias("removed"), "line_id", "left").groupBy("file_path").agg(
        F.count_if(kept).alias("kept"), F.count_if("removed.own").alias("deleted"), F.count_if(~F.col("removed.own")).alias("retweets"),
        F.coalesce(F.sum(F.when(kept, F.col("n_bytes").cast("bigint") + 1)), F.lit(0)).alias("kept_bytes"))


def purge_deleted_tweets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge the collected stream files into a new tree and report on every file."""
    return purge_deleted_tweets(table(spark, data_dir, "tweet_lines"), fresh_dir(spark, "purged-tweets"))
