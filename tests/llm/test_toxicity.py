import random

import pytest
from pyspark.sql import functions as F

from wordmill.llm import toxicity


def _prose(rng, n=60):
    return " ".join("".join(rng.choices(["an", "the", "re", "ou", "ti"], k=rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def index(spark):
    rng = random.Random(4)
    rows = [(_prose(rng), 0) for _ in range(400)]
    rows += [(_prose(rng) + rng.choice([" Blockhead", " knavery", " knavish", " knaveling"]), 1) for _ in range(90)]
    rows += [(_prose(rng) + " the same passage again", 1)] * 30 + [(None, 0), ("", None), ("x", 5)]
    return toxicity.learn_toxicity(spark.createDataFrame(rows, "text string, toxic int"))


def test_scores(spark, index):
    rng = random.Random(9)
    rows = [(1, _prose(rng) + " you blockhead!"), (2, "knaves"), (3, _prose(rng)), (4, None), (5, ""), (6, "passage again"),
            (7, _prose(rng, 100_000)), (1, "blockhead")]
    df = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, toxicity string")
    got = {(r.doc_id, r.text): r.toxicity for r in toxicity.score_toxicity(df, index).collect()}
    assert len(got) == len(rows)
    assert {k for k, v in got.items() if v >= 0.5} == {rows[0], rows[1], rows[7]}


def test_blocks_find_the_nearest(index):
    rng = random.Random(1)
    for _ in range(30):
        counts = index.counts(" ".join(rng.choices(["blockhead", "knavish", "knavery", "knaves"], k=3)))
        terms, query = index._vector(counts)
        scores = [0.0] * len(index.labels)
        for term, weight in zip(terms, query):
            for i, w in zip(*index.postings[term][:2]):
                scores[i] += weight * w
        best = sorted((-round(s, 9), i) for i, s in enumerate(scores) if s)[:toxicity.NEIGHBOURS]
        assert index.nearest(counts) == [(-s, i) for s, i in best]


def test_row_order_changes_no_score(spark):
    rng = random.Random(6)
    passage = _prose(rng, 40)
    rows = [(i, _prose(rng) + rng.choice([" blockhead", " knave", ""]) + (f" {passage}" if i % 3 else ""), int(i % 4 == 0)) for i in range(300)]
    rows = [(i, text, int("blockhead" in text or "knave" in text)) for i, text, _ in rows]
    rows += [(1000 + i, text + " extra", toxic) for i, text, toxic in rows[:100]]
    texts = [text for _, text, _ in rows]
    learn = lambda rows: toxicity.learn_toxicity(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    one, other = learn(rows), learn(rows[::-1])
    assert [one.score(t) for t in texts] == [other.score(t) for t in texts]
    # Near copies are mostly one example, texts with only a passage in common are not.
    toxic = sum(t for _, _, t in rows[:300])
    assert toxic - 10 < int(one.labels.sum()) < toxic + 30
    label = {i: t for i, _, t in rows}
    assert all(label[i] for i in one.score("you blockhead")[3])


def test_without_examples(spark):
    index = toxicity.learn_toxicity(spark.createDataFrame([], "text string, toxic int"))
    assert index.score("anything") == (0.0, -1, 0.0, [])


def test_held_out_documents(spark, data_root):
    got = toxicity.document_toxicity(spark, f"{data_root}/sf0.1")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet").where("toxic is not null")
    rows = got.where("held_out").join(labels, "doc_id").groupBy("toxic", "predicted").agg(F.count(F.lit(1))).collect()
    n = {(t, p): c for t, p, c in rows}
    # Some of these labels mark texts that hold nothing toxic at all.
    assert n[1, 1] >= 0.7 * (n[1, 1] + n.get((1, 0), 0)) and n.get((0, 1), 0) <= 0.01 * n[0, 0]
