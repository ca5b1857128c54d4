"""Tweet sentiment: lexicon scores, daily trends, hand-label consensus and a
trained classifier.

The lexicon is the ``positive`` and ``negative`` side lists with weights.  The
classifier does without it and learns its words' weights from the labels.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.tweets import event_day, tweets
from ..functions.words import words
from ..operators.side import with_side_data
from ..sources.tables import table

LABELS = ("negative", "neutral", "positive")


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "tweet_lines")


def lexicon(side_words: DataFrame) -> DataFrame:
    """word, score = positive weight - negative weight (greatest weight per list)."""
    entries = side_words.where(F.col("list_name").isin("positive", "negative") & F.col("weight").isNotNull())
    entries = entries.select(F.lower(F.trim("word")).alias("word"), "list_name", "weight")
    per_list = entries.groupBy("word").agg(
        F.max(F.when(F.col("list_name") == "positive", F.col("weight"))).alias("pos"),
        F.max(F.when(F.col("list_name") == "negative", F.col("weight"))).alias("neg"))
    return per_list.select("word", (F.coalesce("pos", F.lit(0.0)) - F.coalesce("neg", F.lit(0.0))).alias("score"))


def score_tweets(lines: DataFrame, side_words: DataFrame, extra=()) -> DataFrame:
    """tweet_id, score = summed word scores over all occurrences, matched = occurrences found."""
    found = tweets(lines, ["text", *extra]).select("tweet_id", *extra, F.explode_outer(words("text", lower=True)).alias("word"))
    # Tweets already lie by id, so only the lexicon moves.
    return with_side_data(found, lexicon(side_words), "word").groupBy("tweet_id", *extra).agg(
        F.coalesce(F.sum("score"), F.lit(0.0)).alias("score"), F.count("score").cast("int").alias("matched"))


def tweet_sentiment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_tweets(_lines(spark, data_dir), table(spark, data_dir, "side_words"))


def sentiment_by_day(lines: DataFrame, side_words: DataFrame) -> DataFrame:
    s = score_tweets(lines, side_words, extra=("created_at", "lang")).where(F.col("created_at").isNotNull())
    return s.groupBy(event_day("created_at").alias("day"), "lang").agg(
        F.count(F.lit(1)).alias("tweets"), F.avg("score").alias("avg_score"),
        F.count(F.when(F.col("score") > 0, 1)).alias("positive"),
        F.count(F.when(F.col("score") < 0, 1)).alias("negative"))


def daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return sentiment_by_day(_lines(spark, data_dir), table(spark, data_dir, "side_words"))


# ---------------------------------------------------------------- hand labels

def consensus(labels: DataFrame) -> DataFrame:
    """tweet_id, votes, label (most frequent, null on a tie), agreement = top share."""
    rows = labels.distinct().where(F.col("label").isNotNull())
    per = rows.groupBy("tweet_id", "label").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("tweet_id")
    ranked = per.withColumn("votes", F.sum("n").over(w)).withColumn("top", F.max("n").over(w))
    tops = ranked.where(F.col("n") == F.col("top"))
    return tops.groupBy("tweet_id").agg(
        F.first("votes").cast("bigint").alias("votes"),
        F.when(F.count(F.lit(1)) == 1, F.first("label")).alias("label"),
        (F.first("top") / F.first("votes")).alias("agreement"))


def label_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    return consensus(table(spark, data_dir, "tweet_labels"))


def training_labels(labels: DataFrame) -> DataFrame:
    """tweet_id, label: the most frequent non-null label over distinct (tweet, annotator, label); ties dropped."""
    rows = labels.select("tweet_id", "annotator", "label").distinct().where(F.col("label").isNotNull())
    per = rows.groupBy("tweet_id", "label").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("tweet_id")
    per = per.withColumn("top", F.max("n").over(w)).withColumn("n_top", F.count(F.when(F.col("n") == F.col("top"), 1)).over(w))
    return per.where((F.col("n") == F.col("top")) & (F.col("n_top") == 1)).select("tweet_id", "label")


def word_sets(lines: DataFrame) -> DataFrame:
    """tweet_id, words: the distinct lower-cased words of each tweet."""
    return tweets(lines, ["text"]).select("tweet_id", F.array_distinct(words("text", lower=True)).alias("words"))


class WordWeights(NamedTuple):
    """A trained classifier: each label's share of tweets, and what each telling word adds to it."""

    shares: dict[str, float]
    weights: DataFrame


def train_classifier(word_sets: DataFrame, labels: DataFrame, min_chi2: float = 16.0, prior: float = 3.0) -> WordWeights:
    """Learn from labelled tweets how far each word speaks for each label.

    A word's weight is the log ratio of a label's share among tweets with the
    word to its share among all, as if ``prior`` tweets of the usual shares had
    been seen too.  Words whose labels differ from the usual shares by a
    chi-square below ``min_chi2`` tell nothing and get no weight.
    """
    known = training_labels(labels).where(F.col("label").isin(*LABELS)).join(word_sets, "tweet_id")
    counts = [F.count_if(F.col("label") == label).alias(label) for label in LABELS]
    seen = known.agg(*counts).first()
    shares = {label: (seen[label] + 1) / (sum(seen) + len(LABELS)) for label in LABELS}
    per_word = known.select("label", F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"), *counts)
    chi2 = sum(((F.col(label) - F.col("n") * p) ** 2 / (F.col("n") * p) for label, p in shares.items()), F.lit(0.0))
    weights = per_word.where(chi2 >= min_chi2).select(
        "word", *[F.log((F.col(label) + prior * p) / ((F.col("n") + prior) * p)).alias(label) for label, p in shares.items()])
    return WordWeights(shares, weights)


def predict_labels(model: WordWeights, word_sets: DataFrame) -> DataFrame:
    """tweet_id and the likeliest label of every tweet."""
    found = with_side_data(word_sets.select("tweet_id", F.explode_outer("words").alias("word")), model.weights, "word")
    sums = found.groupBy("tweet_id").agg(*[
        (F.coalesce(F.sum(label), F.lit(0.0)) + math.log(p)).alias(label) for label, p in model.shares.items()])
    ranked = F.array(*[F.struct(F.col(label).alias("score"), F.lit(label).alias("label")) for label in LABELS])
    return sums.select("tweet_id", F.array_max(ranked)["label"].alias("label"))


def sentiment_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every tweet by what the hand-labelled ones teach about its words."""
    sets = word_sets(_lines(spark, data_dir))
    return predict_labels(train_classifier(sets, table(spark, data_dir, "tweet_labels")), sets)
