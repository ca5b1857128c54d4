"""Reports over the de-duplicated tweets of a raw tweet stream.

Every report starts from :func:`wordmill.functions.tweets.tweets`: strict JSON
parsing of each line, then one row per tweet id from its first line.  Counts of
"distinct tweets" are therefore plain row counts after that step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.tweets import event_day, event_hour, tweets
from ..functions.words import words
from ..operators.pairs import item_pairs
from ..operators.topk import top_k, top_k_per_group
from ..sources.tables import table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "tweet_lines")


# ---------------------------------------------------------------- hashtags

def count_hashtags(lines: DataFrame) -> DataFrame:
    """tag, tweets, users: case-folded hashtags, each counted once per tweet."""
    t = tweets(lines, ["hashtags"])
    tags = t.select("tweet_id", "user_id", F.explode("hashtags").alias("tag"))
    return tags.groupBy("tag").agg(F.count(F.lit(1)).alias("tweets"),
                                   F.countDistinct("user_id").alias("users"))


def hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_hashtags(_lines(spark, data_dir))


def tag_hours(lines: DataFrame) -> DataFrame:
    """hour, tag, tweets: distinct tweets per event-time hour and hashtag."""
    t = tweets(lines, ["hashtags", "created_at"])
    tags = t.select(event_hour("created_at").alias("hour"), F.explode("hashtags").alias("tag"))
    return tags.where(F.col("hour").isNotNull()).groupBy("hour", "tag").agg(F.count(F.lit(1)).alias("tweets"))


def top_hashtags_per_hour(lines: DataFrame, k: int = 3) -> DataFrame:
    counts = tag_hours(lines)
    ranked = top_k_per_group(counts, ["hour"], [F.col("tweets").desc(), F.col("tag")], k)
    return ranked.select("hour", F.col("rank").cast("int"), "tag", "tweets")


def hourly_top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_hashtags_per_hour(_lines(spark, data_dir))


def trending_tags(lines: DataFrame, min_tweets: int = 10, factor: float = 3.0) -> DataFrame:
    """(tag, hour) whose count is >= ``min_tweets`` and >= factor x its previous-24h mean.

    The baseline is a range window over the tag's own hours; hours without
    tweets contribute zero simply by being absent from the range.  A tag's
    window holds at most one row per hour of the collection, so even the
    busiest tag stays small.
    """
    counts = tag_hours(lines).withColumn("_s", F.unix_seconds("hour"))
    w = Window.partitionBy("tag").orderBy("_s").rangeBetween(-24 * 3600, -3600)
    base = F.coalesce(F.sum("tweets").over(w), F.lit(0)) / 24.0
    out = counts.withColumn("baseline", base.cast("double"))
    out = out.where((F.col("tweets") >= min_tweets) & (F.col("tweets") >= factor * F.col("baseline")))
    return out.select("tag", "hour", "tweets", "baseline")


def trending_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    return trending_tags(_lines(spark, data_dir))


def tag_pairs(lines: DataFrame) -> DataFrame:
    """tag1 < tag2, tweets: distinct tweets carrying both hashtags."""
    t = tweets(lines, ["hashtags"])
    pairs = item_pairs(t, "hashtags", first="tag1", second="tag2")
    return pairs.groupBy("tag1", "tag2").agg(F.count(F.lit(1)).alias("tweets"))


def hashtag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    return tag_pairs(_lines(spark, data_dir))


# ---------------------------------------------------------------- mentions

def mention_rows(lines: DataFrame) -> DataFrame:
    """tweet_id, src = author, dst = each distinct mentioned id."""
    t = tweets(lines, ["mention_ids"])
    return t.select("tweet_id", F.col("user_id").alias("src"), F.explode("mention_ids").alias("dst"))


def count_mentions(lines: DataFrame) -> DataFrame:
    m = mention_rows(lines)
    return m.groupBy(F.col("dst").alias("user_id")).agg(
        F.count(F.lit(1)).alias("mentions"), F.countDistinct("src").alias("mentioners"))


def mention_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_mentions(_lines(spark, data_dir))


def mention_edges(lines: DataFrame) -> DataFrame:
    """src, dst, weight = distinct tweets by src mentioning dst (self-mentions kept)."""
    return mention_rows(lines).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("weight"))


def mention_graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return mention_edges(_lines(spark, data_dir))


def mutual_pairs(lines: DataFrame) -> DataFrame:
    """u1 < u2 where each mentions the other, with the tweet count each way."""
    e = mention_edges(lines).where(F.col("src") != F.col("dst"))
    fwd = e.where(F.col("src") < F.col("dst")).select(
        F.col("src").alias("u1"), F.col("dst").alias("u2"), F.col("weight").alias("u1_to_u2"))
    back = e.where(F.col("src") > F.col("dst")).select(
        F.col("dst").alias("u1"), F.col("src").alias("u2"), F.col("weight").alias("u2_to_u1"))
    return fwd.join(back, ["u1", "u2"], "inner").select("u1", "u2", "u1_to_u2", "u2_to_u1")


def mutual_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    return mutual_pairs(_lines(spark, data_dir))


# ---------------------------------------------------------------- links, sources, languages

def count_url_hosts(lines: DataFrame) -> DataFrame:
    t = tweets(lines, ["urls"])
    hosts = F.array_distinct(F.transform(
        F.filter("urls", lambda u: u.contains("://")),
        lambda u: F.lower(F.regexp_extract(u, "^.*?://([^/]*)", 1))))
    h = t.select("tweet_id", F.explode(hosts).alias("host"))
    return h.groupBy("host").agg(F.count(F.lit(1)).alias("tweets"))


def url_host_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_url_hosts(_lines(spark, data_dir))


def count_per_source(lines: DataFrame) -> DataFrame:
    t = tweets(lines, ["source"])
    return t.groupBy("source").agg(F.count(F.lit(1)).alias("tweets"), F.countDistinct("user_id").alias("users"))


def tweets_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_per_source(_lines(spark, data_dir))


def count_per_language(lines: DataFrame) -> DataFrame:
    t = tweets(lines, ["lang"])
    per = t.groupBy("lang").agg(F.count(F.lit(1)).alias("tweets"))
    # The share's denominator is the sum over the (few) language rows.
    return per.withColumn("share", F.col("tweets") / F.sum("tweets").over(Window.partitionBy()))


def tweets_per_language(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_per_language(_lines(spark, data_dir))


# ---------------------------------------------------------------- time

def count_per_hour(lines: DataFrame) -> DataFrame:
    t = tweets(lines, ["created_at", "is_retweet"])
    t = t.where(F.col("created_at").isNotNull())
    return t.groupBy(event_hour("created_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("tweets"), F.countDistinct("user_id").alias("users"),
        F.count(F.when(F.col("is_retweet"), 1)).alias("retweets"))


def tweets_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_per_hour(_lines(spark, data_dir))


def lateness_by_day(lines: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    t = tweets(lines, ["created_at"], keep=("received_at",)).where(F.col("created_at").isNotNull())
    lag_us = F.unix_micros("received_at") - F.unix_micros("created_at")
    t = t.withColumn("_lag", lag_us)
    return t.groupBy(event_day("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("tweets"),
        F.count(F.when(F.col("_lag") > late_after_seconds * 1_000_000, 1)).alias("late"),
        F.floor(F.max("_lag") / 1_000_000).cast("bigint").alias("max_lag_seconds"))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return lateness_by_day(_lines(spark, data_dir))


# ---------------------------------------------------------------- accounts

def activity_by_user(lines: DataFrame) -> DataFrame:
    t = tweets(lines, ["created_at", "followers_count", "in_reply_to_status_id"])
    return t.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("tweets"), F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"), F.max("followers_count").alias("max_followers"),
        F.count("in_reply_to_status_id").alias("replies"))


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity_by_user(_lines(spark, data_dir))


def most_active_accounts(lines: DataFrame, k: int = 50) -> DataFrame:
    """The k accounts with most distinct tweets and the name on each one's latest tweet id.

    Counting and the greatest tweet id are fixed-width hash aggregates; the
    names are then fetched for the k winners only, a side of exactly k rows.
    """
    t = tweets(lines, ["screen_name"])
    per = t.groupBy("user_id").agg(F.count(F.lit(1)).alias("tweets"), F.max("tweet_id").alias("tweet_id"))
    best = top_k(per, [F.col("tweets").desc(), F.col("user_id")], k)
    names = t.select("tweet_id", "screen_name").join(F.broadcast(best.select("tweet_id")), "tweet_id")
    out = best.join(names, "tweet_id", "left")
    return out.select(F.col("rank").cast("int"), "user_id", "tweets", "screen_name")


def top_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return most_active_accounts(_lines(spark, data_dir))


# ---------------------------------------------------------------- geo, retweets, replies

def geo_cells(lines: DataFrame) -> DataFrame:
    t = tweets(lines, ["coordinates"])
    xy = F.col("coordinates")["coordinates"]
    ok = (F.size(xy) == 2) & F.get(xy, 0).isNotNull() & F.get(xy, 1).isNotNull()
    g = t.where(F.coalesce(ok, F.lit(False)))
    return g.groupBy(F.floor(F.get(xy, 0)).cast("int").alias("lon_cell"),
                     F.floor(F.get(xy, 1)).cast("int").alias("lat_cell")).agg(F.count(F.lit(1)).alias("tweets"))


def geo_grid_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo_cells(_lines(spark, data_dir))


def _seen(target: DataFrame, ids: DataFrame, flag: str) -> DataFrame:
    """``target`` with ``flag`` = whether its tweet_id is a tweet id of ``ids``."""
    marks = ids.select("tweet_id").withColumn(flag, F.lit(True))
    return target.join(marks, "tweet_id", "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def count_retweets(lines: DataFrame) -> DataFrame:
    t = tweets(lines, ["retweeted_id", "is_retweet"])
    rt = t.where(F.col("is_retweet") & F.col("retweeted_id").isNotNull())
    per = rt.groupBy(F.col("retweeted_id").alias("tweet_id")).agg(
        F.count(F.lit(1)).alias("retweets"), F.countDistinct("user_id").alias("retweeters"))
    return _seen(per, t, "original_seen")


def retweet_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_retweets(_lines(spark, data_dir))


def count_replies(lines: DataFrame) -> DataFrame:
    t = tweets(lines, ["in_reply_to_status_id"])
    rp = t.where(F.col("in_reply_to_status_id").isNotNull())
    per = rp.groupBy(F.col("in_reply_to_status_id").alias("tweet_id")).agg(
        F.count(F.lit(1)).alias("replies"), F.countDistinct("user_id").alias("repliers"))
    return _seen(per, t, "target_seen")


def reply_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_replies(_lines(spark, data_dir))


# ---------------------------------------------------------------- words

def tweet_words(lines: DataFrame, extra=()) -> DataFrame:
    """One row per lower-cased word occurrence of each distinct tweet."""
    t = tweets(lines, ["text", *extra])
    return t.select("tweet_id", *extra, F.explode(words("text", lower=True)).alias("word"))


def count_lower_words(lines: DataFrame) -> DataFrame:
    """word, cnt = occurrences, tweets = distinct tweets containing it.

    Each tweet's words are sorted, so that a word's first occurrence in its tweet is
    known without grouping by tweet: a task keeps counts of its words only.
    """
    t = tweets(lines, ["text"]).select(F.array_sort(words("text", lower=True)).alias("ws"))
    w = t.select(F.inline(F.arrays_zip(F.col("ws").alias("word"), F.concat(F.array(F.lit("")), "ws").alias("before"))))
    w = w.where(F.col("word").isNotNull())
    return w.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"), F.count_if(F.col("word") != F.col("before")).alias("tweets"))


def lowercase_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_lower_words(_lines(spark, data_dir))


def day_word_counts(lines: DataFrame) -> DataFrame:
    w = tweet_words(lines, ["created_at"]).where(F.col("created_at").isNotNull())
    return w.groupBy(event_day("created_at").alias("day"), "word").agg(F.count(F.lit(1)).alias("cnt"))


def top_words_by_day(lines: DataFrame, k: int = 10) -> DataFrame:
    ranked = top_k_per_group(day_word_counts(lines), ["day"], [F.col("cnt").desc(), F.col("word")], k)
    return ranked.select("day", F.col("rank").cast("int"), "word", "cnt")


def top_words_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_words_by_day(_lines(spark, data_dir))


def tfidf_by_day(lines: DataFrame, k: int = 20) -> DataFrame:
    """Each day's k words of highest tf * ln(D / d), a day being one document."""
    tf = day_word_counts(lines)
    # D, the number of days with tweets, is a scalar subquery.
    days = tweets(lines, ["created_at"]).where(F.col("created_at").isNotNull())
    n_days = days.select(event_day("created_at").alias("day")).distinct().agg(F.count(F.lit(1))).scalar()
    df_ = tf.groupBy("word").agg(F.count(F.lit(1)).alias("d"))
    scored = tf.join(df_, "word")
    scored = scored.withColumn("score", F.col("cnt") * F.log(n_days / F.col("d")))
    scored = scored.where(F.col("score") > 0)
    ranked = top_k_per_group(scored, ["day"], [F.col("score").desc(), F.col("word")], k)
    return ranked.select("day", F.col("rank").cast("int"), "word", F.col("score").cast("double"))


def tfidf_terms_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return tfidf_by_day(_lines(spark, data_dir))


def vocabulary_growth(lines: DataFrame) -> DataFrame:
    """day, new_words (first used that day), vocabulary (first used on or before it).

    Every day with tweets gets a row, including a day whose tweets hold no words.
    """
    t = tweets(lines, ["text", "created_at"]).where(F.col("created_at").isNotNull())
    t = t.select(event_day("created_at").alias("day"), "text")
    dw = t.select("day", F.explode(words("text", lower=True)).alias("word"))
    first = dw.groupBy("word").agg(F.min("day").alias("day"))
    per_day = first.groupBy("day").agg(F.count(F.lit(1)).alias("new_words"))
    all_days = t.select("day").distinct()
    out = all_days.join(per_day, "day", "left").withColumn("new_words", F.coalesce("new_words", F.lit(0)).cast("bigint"))
    # One row per day: the running total runs over a handful of rows.
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return out.withColumn("vocabulary", F.sum("new_words").over(w).cast("bigint"))


def new_words_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return vocabulary_growth(_lines(spark, data_dir))


def bigrams(lines: DataFrame) -> DataFrame:
    """w1, w2 for each pair of consecutive lower-cased words of a tweet."""
    t = tweets(lines, ["text"])
    ws = t.select(words("text", lower=True).alias("_w"))
    pairs = F.arrays_zip(F.slice("_w", 1, F.greatest(F.size("_w") - 1, F.lit(0))),
                         F.slice("_w", 2, F.greatest(F.size("_w"), F.lit(1))))
    b = ws.where(F.size("_w") >= 2).select(F.explode(pairs).alias("_p"))
    return b.select(F.col("_p")["0"].alias("w1"), F.col("_p")["1"].alias("w2"))


def count_bigrams(lines: DataFrame) -> DataFrame:
    return bigrams(lines).groupBy("w1", "w2").agg(F.count(F.lit(1)).alias("cnt"))


def bigram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_bigrams(_lines(spark, data_dir))


def bigram_frequencies(lines: DataFrame) -> DataFrame:
    c = count_bigrams(lines)
    # Totals per first word are a second aggregate joined back on w1; a window
    # partitioned by w1 would put every bigram of a hot first word in one task.
    tot = c.groupBy("w1").agg(F.sum("cnt").alias("_tot"))
    return c.join(tot, "w1").select("w1", "w2", "cnt", (F.col("cnt") / F.col("_tot")).alias("freq"))


def bigram_relative_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return bigram_frequencies(_lines(spark, data_dir))


def word_pairs(lines: DataFrame) -> DataFrame:
    t = tweets(lines, ["text"])
    ws = t.select("tweet_id", words("text", lower=True).alias("_w"))
    pairs = item_pairs(ws, "_w", first="w1", second="w2")
    return pairs.groupBy("w1", "w2").agg(F.count(F.lit(1)).alias("tweets"))


def word_cooccurrence_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return word_pairs(_lines(spark, data_dir))


#: Width of a posting block in tweet-id space.  Tweet ids grow with time, so
#: a block holds the ids of a bounded stretch of the collection.
POSTING_BLOCK = 1 << 40


def posting_blocks(lines: DataFrame, block: int = POSTING_BLOCK) -> DataFrame:
    """word, block, postings: ascending tweet ids per word and id range.

    This is the layout to store and query at scale: each row is bounded by
    the ids of one block, however common the word, and a word's full list is
    its blocks in block order.
    """
    t = tweets(lines, ["text"])
    wt = t.select("tweet_id", F.explode(F.array_distinct(words("text", lower=True))).alias("word"))
    wt = wt.withColumn("block", F.floor(F.col("tweet_id") / F.lit(block)).cast("bigint"))
    return wt.groupBy("word", "block").agg(F.array_sort(F.collect_list("tweet_id")).alias("postings"))


def postings(lines: DataFrame) -> DataFrame:
    """word, df, postings = ascending distinct tweet ids containing the word.

    Built from :func:`posting_blocks`: the id lists are gathered block by
    block and only concatenated in block order per word, so the final step
    moves sorted blocks rather than single ids.  A word's row still holds its
    whole list, which bounds this form by the largest posting list.
    """
    blocks = posting_blocks(lines)
    per = blocks.groupBy("word").agg(F.array_sort(F.collect_list(F.struct("block", "postings"))).alias("_b"))
    merged = F.flatten(F.transform("_b", lambda b: b["postings"]))
    return per.select("word", F.size(merged).cast("bigint").alias("df"), merged.alias("postings"))


def inverted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return postings(_lines(spark, data_dir))
