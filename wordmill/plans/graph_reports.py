"""Graph reports: reply chains, conversations, account components and PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.tweets import tweets
from ..operators.graph import communities, connected_components, cut_lineage, distances, pagerank, root_pointers, shuffle_join
from ..sources.tables import table
from .tweet_reports import mention_rows


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "tweet_lines")


def reply_roots(lines: DataFrame) -> DataFrame:
    """tweet_id, root_id, depth, root_missing (plus user_id for conversation sizes)."""
    t = cut_lineage(tweets(lines, ["in_reply_to_status_id"]).select("tweet_id", "user_id", "in_reply_to_status_id"))
    ids = t.select(F.col("tweet_id").alias("in_reply_to_status_id"), F.lit(True).alias("_in"))
    t = t.join(ids, "in_reply_to_status_id", "left")
    nodes = t.select(F.col("tweet_id").alias("id"),
                     F.when(F.col("_in"), F.col("in_reply_to_status_id")).alias("parent"),
                     (F.col("in_reply_to_status_id").isNotNull() & F.col("_in").isNull()).alias("dangling"),
                     "user_id")
    roots = root_pointers(nodes.select("id", "parent"))
    flags = nodes.select(F.col("id").alias("root"), F.col("dangling").alias("root_missing"))
    out = roots.join(flags, "root", "left").join(nodes.select("id", "user_id"), "id")
    return out.select(F.col("id").alias("tweet_id"), F.col("root").alias("root_id"), "depth",
                      F.coalesce("root_missing", F.lit(False)).alias("root_missing"), "user_id")


def reply_chain_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    return reply_roots(_lines(spark, data_dir)).drop("user_id")


def conversations(lines: DataFrame) -> DataFrame:
    r = reply_roots(lines)
    per = r.groupBy("root_id").agg(F.count(F.lit(1)).alias("tweets"), F.countDistinct("user_id").alias("participants"),
                                  F.max("depth").cast("int").alias("max_depth"))
    return per.where(F.col("tweets") > 1)


def conversation_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return conversations(_lines(spark, data_dir))


def account_graph_components(lines: DataFrame) -> DataFrame:
    t = cut_lineage(tweets(lines, ["mention_ids", "in_reply_to_user_id"]).select("user_id", "mention_ids", "in_reply_to_user_id"))
    mentions = t.select(F.col("user_id").alias("src"), F.explode("mention_ids").alias("dst"))
    replies = t.where(F.col("in_reply_to_user_id").isNotNull()).select(
        F.col("user_id").alias("src"), F.col("in_reply_to_user_id").alias("dst"))
    edges = mentions.unionByName(replies)
    vertices = t.select(F.col("user_id").alias("id")).unionByName(edges.select(F.col("dst").alias("id"))).distinct()
    comp = connected_components(edges, vertices)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select(F.col("id").alias("user_id"), "component", "size")


def account_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return account_graph_components(_lines(spark, data_dir))


def mention_ranks(lines: DataFrame, damping: float = 0.85, tol: float = 1e-9) -> DataFrame:
    m = mention_rows(lines)
    edges = m.where(F.col("src") != F.col("dst")).select("src", "dst").distinct()
    authors = tweets(lines).select(F.col("user_id").alias("id"))
    vertices = authors.unionByName(m.select(F.col("dst").alias("id"))).distinct()
    ranks = pagerank(edges, vertices, damping, tol)
    return ranks.select(F.col("id").alias("user_id"), "rank")


def mention_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    return mention_ranks(_lines(spark, data_dir))


def account_distances(lines: DataFrame) -> DataFrame:
    """user_id, steps: contacts from the most mentioned account to each account that it is connected with.

    Accounts are in contact if one mentions the other.  The start is the account that
    the most tweets of others mention, ties by the smallest id.
    """
    m = cut_lineage(mention_rows(lines).where(F.col("src") != F.col("dst")).select("src", "dst"))
    start = m.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "id").limit(1)
    return distances(m, start).withColumnRenamed("id", "user_id")


def mention_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    return account_distances(_lines(spark, data_dir))


def account_communities(lines: DataFrame) -> DataFrame:
    """user_id, community, members, inner_share: groups of accounts that mention each other.

    An edge weighs as much as two accounts' distinct tweets that mention each other.
    ``inner_share`` is the part of the community's mentions, given and received, that
    stays within it; accounts that nobody else mentions and that mention nobody else
    are left out.
    """
    m = mention_rows(lines).where(F.col("src") != F.col("dst"))
    edges = cut_lineage(m.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("weight")))
    found = cut_lineage(communities(edges))
    within = edges
    for end in ("src", "dst"):
        within = shuffle_join(within, found.select(F.col("id").alias(end), F.col("community").alias(f"{end}_community")), end)
    sides = within.select(F.explode(F.array("src_community", "dst_community")).alias("community"), "weight",
                          (F.col("src_community") == F.col("dst_community")).alias("inner"))
    shares = sides.groupBy("community").agg((F.sum(F.when(F.col("inner"), F.col("weight")).otherwise(0)) / F.sum("weight")).alias("inner_share"))
    sizes = found.groupBy("community").agg(F.count(F.lit(1)).alias("members"))
    return shuffle_join(found, shuffle_join(sizes, shares, "community"), "community").select(
        F.col("id").alias("user_id"), "community", "members", "inner_share")


def mention_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    return account_communities(_lines(spark, data_dir))
