"""Telling a tweet's language from its text, learnt from the tweets whose language is known."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.tweets import first_copies, single_value
from ..operators.graph import cut_lineage
from ..sources.tables import table

UNKNOWN = "und"


def _string(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def language_features(text: Column) -> Column:
    """The lower-cased words of a text and their groups of three letters, without names and links."""
    plain = F.lower(F.regexp_replace(F.coalesce(text, F.lit("")), r"https?://\S+|[@#][\p{L}\p{N}_]+", " "))
    words = F.regexp_extract_all(plain, F.lit(r"\p{L}+"), 0)
    groups = F.flatten(F.transform(words, lambda w: F.transform(
        F.sequence(F.lit(1), F.length(w)), lambda i: F.concat(F.lit("_"), F.substring(F.concat(F.lit("^"), w, F.lit("$")), i, 3)))))
    return F.concat(words, groups)


def tweet_languages(lines: DataFrame) -> DataFrame:
    """tweet_id, text, lang of every distinct tweet; what is not a string is null."""
    parsed = lines.select("line_id", F.explode(F.array(single_value(F.col("value"), "id: bigint, user: struct<id: bigint>, text: variant, lang: variant"))).alias("t"))
    rows = parsed.where("t.id is not null and t.user.id is not null").select(
        "line_id", F.col("t.id").alias("tweet_id"), _string(F.col("t.text")).alias("text"), _string(F.col("t.lang")).alias("lang"))
    return first_copies(rows).drop("line_id")


def train_language_guesser(known: DataFrame, n_features: int = 1 << 18) -> PipelineModel:
    """Learn from rows of ``text`` and ``lang``; features are hashed, so the model's size is fixed."""
    rows = known.select("lang", language_features(F.col("text")).alias("features"))
    languages = StringIndexer(inputCol="lang", outputCol="label", stringOrderType="frequencyDesc").fit(rows)
    return Pipeline(stages=[
        languages, HashingTF(inputCol="features", outputCol="counts", numFeatures=n_features),
        NaiveBayes(featuresCol="counts", labelCol="label"),
        IndexToString(inputCol="prediction", outputCol="guess", labels=languages.labels),
    ]).fit(rows)


def guess_languages(model: PipelineModel, texts: DataFrame) -> DataFrame:
    """``texts`` with the likeliest language of each in ``guess``, which follows from ``text`` alone."""
    # The first stage numbers known languages, which new texts do not have.
    guesser = PipelineModel(model.stages[1:])
    return guesser.transform(texts.withColumn("features", language_features(F.col("text")))).select(*texts.columns, "guess")


def tweet_language_guess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tweet with its stated language and the one that its text suggests; null where no language is known."""
    found = cut_lineage(tweet_languages(table(spark, data_dir, "tweet_lines")))
    known = found.where(F.col("lang") != UNKNOWN)
    if known.isEmpty():
        return found.select("tweet_id", "lang", F.lit(None).cast("string").alias("guess"))
    return guess_languages(train_language_guesser(known), found).select("tweet_id", "lang", "guess")
