"""Ranked text search: the best documents for each of many queries at once.

Documents are scored by BM25: a query word adds more the rarer it is, and less the
more words the document has.  Exact scores of all documents that share a word with a
query would be about queries times documents, since common words stand in most
texts.  Score bounds avoid that:

1. Every word's ten strongest documents give its largest score, and together a
   first result for each query.  The last score of that result is a threshold.
2. A query's words are ordered by their largest scores.  The weakest words that
   cannot reach the threshold even together are left aside: a document that holds
   no other word of the query is not among its best.
3. Only documents of the remaining words are gathered, and the weak words are
   looked up for those that can still reach the threshold.

No document that belongs to a result is lost, whatever the texts and queries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.words import words as words_of
from .graph import cut_lineage
from .side import bounded_broadcast

#: How soon further occurrences of a word stop to count, and how much length does.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75
#: Scores are compared after rounding to this many decimals.
DECIMALS = 6
#: Scores may fall short of a threshold by so much before rounding.
MARGIN = 2 * 10.0 ** -DECIMALS


def index_texts(docs: DataFrame, words: DataFrame | None = None) -> DataFrame:
    """``word, doc_id, score``: what each word of a document's ``text`` adds to its score.

    ``doc_id`` must tell documents apart.  With ``words`` (one column ``word``) only
    these words are indexed; scores are the same.  Documents without text or words do
    not count.
    """
    split = docs.select("doc_id", words_of("text", lower=True).alias("_words")).where(F.size("_words") > 0)
    size = split.agg(F.count(F.lit(1)).alias("documents"), F.avg(F.size("_words")).alias("mean")).first()
    found = split.select("doc_id", F.size("_words").alias("length"), F.explode("_words").alias("word"))
    if words is not None:
        found = found.join(bounded_broadcast(words.select("word").distinct()), "word", "left_semi")
    counts = cut_lineage(found.groupBy("word", "doc_id").agg(F.count(F.lit(1)).alias("tf"), F.first("length").alias("length")))
    held = counts.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    rarity = F.log(1 + (size.documents - F.col("df") + 0.5) / (F.col("df") + 0.5))
    length = 1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / F.lit(size.mean)
    score = rarity * F.col("tf") * (SATURATION + 1) / (F.col("tf") + SATURATION * length)
    return cut_lineage(counts.join(bounded_broadcast(held), "word").select("word", "doc_id", score.alias("score")))


def _best(scores: DataFrame, by: str, k: int) -> DataFrame:
    """The ``k`` best documents of each group with their ``rank``, ties to the smaller id."""
    order = Window.partitionBy(by).orderBy(F.desc("score"), "doc_id")
    return scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _looked_up(wanted: DataFrame, postings: DataFrame) -> DataFrame:
    """``query_id, doc_id, score`` of wanted ``query_id, doc_id, word`` that the index holds."""
    return bounded_broadcast(wanted).join(postings, ["word", "doc_id"]).select("query_id", "doc_id", "score")


def query_words(queries: DataFrame) -> DataFrame:
    """``query_id, word`` for the distinct words of each query's ``text``."""
    return queries.select("query_id", F.explode(words_of("text", lower=True)).alias("word")).distinct()


def search(postings: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``query_id, rank, doc_id, score`` of the ``k`` best indexed documents for each query's ``text``.

    Only documents that share a word with the query are returned.  Repeated words
    count once; so do repeated rows of one ``query_id``.
    """
    strongest = cut_lineage(_best(postings, "word", k))
    largest = strongest.where("rank = 1").select("word", F.col("score").alias("most"))
    terms = cut_lineage(query_words(queries).join(largest, "word"))

    # A first result: the strongest documents of the query's words, with their whole scores.
    first = terms.select("query_id", "word").join(strongest.select("word", "doc_id"), "word").select("query_id", "doc_id").distinct()
    first = _looked_up(first.join(terms.select("query_id", "word"), "query_id"), postings)
    first = _best(first.groupBy("query_id", "doc_id").agg(F.sum("score").alias("score")), "query_id", k)
    least = first.where(F.col("rank") == k).select("query_id", (F.col("score") - MARGIN).alias("least"))

    weakest_first = Window.partitionBy("query_id").orderBy("most", "word")
    terms = terms.join(least, "query_id", "left").select(
        "query_id", "word", "most", F.coalesce("least", F.lit(0.0)).alias("least"),
        F.sum("most").over(weakest_first).alias("_reach"), F.sum("most").over(Window.partitionBy("query_id")).alias("_all"))
    weak = F.col("_reach") < F.col("least")
    terms = cut_lineage(terms.withColumn("weak", weak).withColumn(
        "rest", F.coalesce(F.sum(F.when(F.col("weak"), F.col("most"))).over(Window.partitionBy("query_id")), F.lit(0.0))))

    strong = bounded_broadcast(terms.where(~F.col("weak")))
    able = F.col("score") + F.col("_all") - F.col("most") >= F.col("least")
    gathered = postings.join(strong, "word").where(able).groupBy("query_id", "doc_id").agg(
        F.sum("score").alias("score"), F.first("least").alias("least"), F.first("rest").alias("rest"))
    gathered = cut_lineage(gathered.where(F.col("score") + F.col("rest") >= F.col("least")).select("query_id", "doc_id", "score"))
    asked = gathered.select("query_id", "doc_id").join(terms.where("weak").select("query_id", "word"), "query_id")
    whole = gathered.unionByName(_looked_up(asked, postings)).groupBy("query_id", "doc_id").agg(
        F.round(F.sum("score"), DECIMALS).alias("score"))
    return _best(whole, "query_id", k).select("query_id", "rank", "doc_id", "score")
