"""Lexicon rules, label consensus and classifier quality."""

from pyspark.sql import functions as F

from wordmill.plans import sentiment as S

SIDE = [(1, "positive", " Good", 1.0), (2, "positive", "good", 2.0), (3, "negative", "good", 0.5),
        (4, "negative", "bad ", 1.5), (5, "stop", "the", None), (6, "positive", "meh", None)]


def test_lexicon_rules(spark):
    side = spark.createDataFrame(SIDE, "entry_id int, list_name string, word string, weight double")
    assert {r.word: r.score for r in S.lexicon(side).collect()} == {"good": 1.5, "bad": -1.5}


def test_scores_count_every_occurrence(spark):
    side = spark.createDataFrame(SIDE, "entry_id int, list_name string, word string, weight double")
    # Made-up tweet lines for the test.
    lines = spark.createDataFrame([(1, '{"id": 1, "user": {"id": 2}, "text": "GOOD good bad meh"}'),
                                   (2, '{"id": 3, "user": {"id": 2}, "text": "nothing here"}')],
                                  "line_id long, value string")
    got = {r.tweet_id: (r.score, r.matched) for r in S.score_tweets(lines, side).collect()}
    assert got == {1: (1.5, 3), 3: (0.0, 0)}


def test_consensus_ties_and_duplicates(spark):
    rows = [(1, "a1", "positive"), (1, "a1", "positive"), (1, "a2", "negative"), (1, "a3", "positive"),
            (2, "a1", "positive"), (2, "a2", "negative"), (3, None, None), (4, None, "neutral")]
    labels = spark.createDataFrame(rows, "tweet_id long, annotator string, label string") \
        .withColumn("labeled_at", F.current_timestamp())
    got = {r.tweet_id: (r.votes, r.label, round(r.agreement, 6)) for r in S.consensus(labels).collect()}
    assert got == {1: (3, "positive", round(2 / 3, 6)), 2: (2, None, 0.5), 4: (1, "neutral", 1.0)}


def test_classifier_beats_always_neutral_on_held_out_labels(spark, data_root):
    d = f"{data_root}/sf0.1"
    lines = spark.read.parquet(f"{d}/tweet_lines.parquet")
    labels = spark.read.parquet(f"{d}/tweet_labels.parquet")
    feats = S.word_sets(lines).cache()
    lab = S.training_labels(labels).withColumn("r", F.rand(11)).cache()
    model = S.train_classifier(feats, labels.join(lab.where("r >= 0.2").select("tweet_id"), "tweet_id"))
    test = lab.where("r < 0.2")
    pred = S.predict_labels(model, feats.join(test.select("tweet_id"), "tweet_id")).withColumnRenamed("label", "pred")
    r = test.join(pred, "tweet_id").agg(F.avg((F.col("pred") == F.col("label")).cast("double")).alias("acc"),
                                        F.avg((F.col("label") == "neutral").cast("double")).alias("base")).first()
    assert r.acc >= r.base + 0.05
