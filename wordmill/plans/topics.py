"""Topics of tweets learnt with latent Dirichlet allocation.

Each distinct tweet is a bag of its lower-cased words, all of which count, but
the less the more tweets they occur in.  Words are hashed to a fixed number of
features, so the model's size doesn't grow with the vocabulary.  The topics are
distributions over the features, and every tweet gets a mixture of topics.

Learning is variational: tasks infer the mixtures of many short texts at once and
add up how much of each feature went to which topic, and only these sums meet.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import IDF, HashingTF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.tweets import tweets
from ..functions.words import words
from ..operators.graph import cut_lineage
from ..sources.tables import table

N_FEATURES = 1 << 17
#: Features of texts that are followed together, gaps after shorter texts included.
BLOCK_CELLS = 32_000


def _digamma(x, derivative: bool = False):
    """The logarithmic derivative of the gamma function for x > 0, or its own derivative."""
    y = x + 6.0
    s = 1.0 / (y * y)
    if derivative:
        return 1 / y + s / 2 + s / y * (1 / 6 - s * (1 / 30 - s * (1 / 42 - s / 30))) + sum(1 / (x + i) ** 2 for i in range(6))
    shift = sum(1 / (x + i) for i in range(6))
    return np.log(y) - 0.5 / y - s * (1 / 12 - s * (1 / 120 - s * (1 / 252 - s / 240))) - shift


def _log_mean(gamma):
    """Expected logarithm of each share of a Dirichlet distribution, by row."""
    return _digamma(gamma) - _digamma(gamma.sum(axis=1, keepdims=True))


def _exp_digamma(x):
    """The exponential of the digamma function for x > 0, to single precision."""
    y = x + 3
    s = 1 / (y * y)
    shift = (3 * x * (x + 2) + 2) / (x * (x + 1) * (x + 2))
    return y * np.exp(-0.5 / y - s * (1 / 12 - s * (1 / 120 - s / 252)) - shift)


def _mixtures(beta, alpha, weights, sizes):
    """Dirichlet parameters of the topics of texts that hold ``sizes`` features each.

    ``beta`` has a row for each feature of each text.  Texts of like size are followed
    together in blocks that fit a processor's cache.  When half of a block has settled,
    the others are dealt into new blocks.
    """
    beta, weights, prior = beta.astype(np.float32), weights.astype(np.float32), alpha.astype(np.float32)[:, None]
    starts = np.cumsum(sizes) - sizes
    found = np.ones((len(alpha), len(sizes)), np.float32)
    left = np.argsort(-sizes, kind="stable")
    while len(left):
        first, moved = 0, []
        while first < len(left):
            longest = sizes[left[first]]
            texts = left[first:first + max(BLOCK_CELLS // longest, 1)]
            first += len(texts)
            place = np.arange(longest)[:, None]
            filled = place < sizes[texts]
            at = np.where(filled, starts[texts] + place, 0)
            own, amounts = np.ascontiguousarray(beta[at].transpose(2, 0, 1)), np.where(filled, weights[at], np.float32(0))
            gamma, moving = found[:, texts], np.ones(len(texts), bool)
            while 2 * np.count_nonzero(moving) > len(texts):
                theta = _exp_digamma(gamma)
                shares = amounts / (np.einsum("kn,ksn->sn", theta, own) + np.float32(1e-35))
                new = prior + theta * np.einsum("sn,ksn->kn", shares, own)
                # The second part is beyond single precision in very long texts.
                moving = np.abs(new - gamma).mean(axis=0) > 1e-3 + 1e-5 * new.mean(axis=0)
                gamma = new
            found[:, texts] = gamma
            moved.append(texts[moving])
        left = np.concatenate(moved)
    return found.T.astype(float)


def _bag_arrays(features, weights):
    """Sizes, features and weights of those texts of a batch that have any, and which these are."""
    sizes = np.diff(features.offsets.to_numpy())
    return np.flatnonzero(sizes), sizes[sizes > 0], features.flatten().to_numpy(), weights.flatten().to_numpy()


def _gathered(state, k: int):
    """For each feature the weight that the texts of a task give to each topic.

    The row without a feature holds the texts' summed logarithmic topic shares.
    """
    def run(batches):
        beta, alpha = state.value
        sums, logs = np.zeros_like(beta), np.zeros(k)
        for batch in batches:
            _, sizes, features, weights = _bag_arrays(batch.column(0), batch.column(1))
            if not len(sizes):
                continue
            own = beta[features]
            log_theta = _log_mean(_mixtures(own, alpha, weights, sizes))
            logs += log_theta.sum(axis=0)
            theta = np.repeat(np.exp(log_theta), sizes, axis=0)
            theta *= (weights / (np.einsum("ij,ij->i", theta, own) + 1e-100))[:, None]
            for topic in range(k):
                sums[:, topic] += np.bincount(features, theta[:, topic], len(beta))
        used = np.flatnonzero(sums.any(axis=1))
        yield pa.RecordBatch.from_arrays(
            [pa.array([None, *used.tolist()], pa.int32()), *[pa.array(np.append(logs[t], sums[used, t])) for t in range(k)]],
            ["feature", *[f"t{t}" for t in range(k)]])
    return run


@dataclass
class TopicModel:
    """``weights``: a row for each feature, a column for each topic; ``prior``: weight of each topic in any text."""

    features: object
    weights: np.ndarray
    prior: np.ndarray

    def mixtures(self, bags: DataFrame) -> DataFrame:
        """tweet_id, mixture: the share of every topic; all 0 for tweets without words."""
        state = bags.sparkSession.sparkContext.broadcast((np.exp(_log_mean(self.weights.T).T), self.prior))

        def run(batches):
            beta, alpha = state.value
            for batch in batches:
                which, sizes, features, weights = _bag_arrays(batch.column(1), batch.column(2))
                found = np.zeros((batch.num_rows, len(alpha)))
                if len(which):
                    gamma = _mixtures(beta[features], alpha, weights, sizes)
                    found[which] = gamma / gamma.sum(axis=1, keepdims=True)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(list(found), pa.list_(pa.float64()))], ["tweet_id", "mixture"])

        return bags.mapInArrow(run, "tweet_id long, mixture array<double>")


def _bags(lines: DataFrame) -> DataFrame:
    # Kept, as several passes read them.
    return cut_lineage(tweets(lines, ["text"]).select("tweet_id", words("text", lower=True).alias("words")))


def learn_topics(bags: DataFrame, k: int = 8, max_iter: int = 20, seed: int = 7) -> tuple[TopicModel, DataFrame]:
    """The topics of ``tweet_id, words``, and the tweets' weighted features.

    Every iteration learns from all tweets, and moves the topics a step towards what it found.
    """
    spark = bags.sparkSession
    to_features = Pipeline(stages=[HashingTF(inputCol="words", outputCol="tf", numFeatures=N_FEATURES),
                                   IDF(inputCol="tf", outputCol="weighted")]).fit(bags)
    vector = F.unwrap_udt("weighted")
    weighted = cut_lineage(to_features.transform(bags).select(
        "tweet_id", vector["indices"].alias("features"), vector["values"].alias("weights")))
    n = max(weighted.where(F.size("features") > 0).count(), 1)
    # Without iterations, this gives the random topics to start from.
    start = LDA(featuresCol="weighted", k=k, maxIter=0, seed=seed, optimizer="online")
    topics = start.fit(to_features.transform(bags.limit(1))).topicsMatrix().toArray()
    alpha = np.full(k, 1 / k)
    for turn in range(max_iter):
        beta = np.exp(_log_mean(topics.T).T)
        state = spark.sparkContext.broadcast((beta, alpha))
        columns = [f"t{t}" for t in range(k)]
        found = weighted.select("features", "weights").mapInArrow(
            _gathered(state, k), "feature int, " + ", ".join(f"{c} double" for c in columns)) \
            .groupBy("feature").agg(*[F.sum(c).alias(c) for c in columns]).toPandas()
        state.destroy()
        is_log = found["feature"].isna().to_numpy()
        sums = np.zeros_like(topics)
        sums[found["feature"][~is_log].to_numpy(np.int64)] = found.loc[~is_log, columns].to_numpy()
        step = (1025.0 + turn) ** -0.51
        topics = (1 - step) * topics + step * (sums * beta + 1 / k)
        # A Newton step for the prior, as long as it stays above 0.
        slope = _digamma(alpha.sum()) - _digamma(alpha) + found.loc[is_log, columns].to_numpy().sum(axis=0) / n
        bend = -_digamma(alpha, derivative=True)
        shared = (slope / bend).sum() / (1 / _digamma(alpha.sum(), derivative=True) + (1 / bend).sum())
        new = alpha - step * (slope - shared) / bend
        alpha = new if (new > 0).all() else alpha
    return TopicModel(to_features, topics, alpha), weighted


def tweet_topic_mixtures(lines: DataFrame, k: int = 8, seed: int = 7) -> DataFrame:
    """tweet_id, topic (the strongest), weight of that topic, mixture over all k topics."""
    model, weighted = learn_topics(_bags(lines), k=k, seed=seed)
    top = F.array_max("mixture")
    return model.mixtures(weighted).select("tweet_id", (F.array_position("mixture", top) - 1).cast("int").alias("topic"),
                                           top.alias("weight"), "mixture")


def topic_terms(lines: DataFrame, k: int = 8, n_terms: int = 10, seed: int = 7) -> DataFrame:
    """topic, term, weight: the strongest words of each learnt topic.

    Where words share a feature, the most frequent one stands for it.
    """
    bags = _bags(lines)
    model, _ = learn_topics(bags, k=k, seed=seed)
    shares = model.weights / model.weights.sum(axis=0)
    strongest = bags.sparkSession.createDataFrame(
        [(t, int(f), float(shares[f, t])) for t in range(k) for f in np.argsort(-shares[:, t], kind="stable")[:n_terms]],
        "topic int, feature int, weight double")
    counts = bags.select(F.explode("words").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    hashed = model.features.stages[0].transform(counts.withColumn("words", F.array("term")))
    terms = hashed.select("term", "n", F.unwrap_udt("tf")["indices"][0].alias("feature"))
    # k * n_terms rows are small enough for every task.
    return terms.join(F.broadcast(strongest), "feature").groupBy("topic", "feature", "weight") \
        .agg(F.max_by("term", F.struct("n", "term")).alias("term")).select("topic", "term", "weight")


def tweet_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    return tweet_topic_mixtures(table(spark, data_dir, "tweet_lines"))


def tweet_topic_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return topic_terms(table(spark, data_dir, "tweet_lines"))
