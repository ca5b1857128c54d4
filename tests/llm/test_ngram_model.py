import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from wordmill.llm import ngram_model as model


def test_elias_fano_restores_values():
    rng = np.random.default_rng(1)
    for gap in (1, 3, 50, 4000):
        values = np.cumsum(rng.integers(0, gap, 5000))
        assert (model.EliasFano(values)[np.arange(5000)] == values).all()
    assert (model.EliasFano(np.zeros(3, int))[np.array([2, 0])] == 0).all()


def _brute(rows):
    """(tokens, known, base, score) of every row, with the model's formulas over plain counts."""
    texts = [[*"".join(c.lower() if "A" <= c <= "Z" else c for c in t or "").split(), None] for _, t, _ in rows]
    learn = [t for t, r in zip(texts, rows) if r[2]]
    one = Counter(w for t in learn for w in t)
    total, scale = Counter(), sum(one.values()) + 0.5 * (len(one) + 1)
    two, three, after = Counter(), Counter(), Counter()
    grams = lambda t: zip(t, ["^", *t], ["^", "^", *t])
    for t in learn:
        for w, b, a in grams(t):
            total[b] += 1
            two[w, b] += 1
            three[w, b, a] += 1
    out = []
    for t in texts:
        score = 0.0
        for w, b, a in grams(t):
            p = (two[w, b] + model.PAIR_PRIOR * (one[w] + 0.5) / scale) / (total[b] + model.PAIR_PRIOR)
            if b != "^":
                p = (three[w, b, a] + model.TRIPLE_PRIOR * p) / (two[b, a] + model.TRIPLE_PRIOR)
            score += math.log10(p)
        out.append((len(t), sum(one[w] > 0 for w in t), sum(math.log10((one[w] + 0.5) / scale) for w in t), score))
    return out


@pytest.mark.parametrize("frequent, prior", [(model.FREQUENT, model.PAIR_PRIOR), (20, 0.01), (0, 0.01)])
def test_scores_match_plain_counts(spark, monkeypatch, frequent, prior):
    monkeypatch.setattr(model, "SHARD_TOKENS", 3000)
    monkeypatch.setattr(model, "FREQUENT", frequent)
    monkeypatch.setattr(model, "PAIR_PRIOR", prior)
    rng = random.Random(8)
    vocab = [f"w{i}" for i in range(150)]
    rows = [(i, " ".join(rng.choices(vocab[:rng.choice([5, 150])], k=rng.randint(0, 60))), i % 5 != 1) for i in range(400)]
    rows += [(900, "unheard Words w1 w2\tW3", False), (901, None, True), (902, "", False), (7, "w1 w2 w3", True), (7, "w1 w2 w3", True),
             (None, "w1 w2", False), (903, "w4 w5 " * 60_000, False)]
    df = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, part boolean, score int")
    expected = sorted((-1 if r[0] is None else r[0], *b) for r, b in zip(rows, _brute(rows)))
    got = sorted((r.doc_id if r.doc_id is not None else -1, r.n_tokens, r.n_known, r.base_score, r.score)
                 for r in model.score_texts(df, "part").collect())
    assert [g[:3] for g in got] == [e[:3] for e in expected]
    for g, e in zip(got, expected):
        assert abs(g[3] - e[3]) < 1e-6 * e[1] and abs(g[4] - e[4]) < 4 * model.STEP * e[1] ** 0.5 + model.STEP * 0.6 * e[1]


def test_rare_words_are_contexts_of_their_own(spark):
    filler = [(i, " ".join(f"f{j}" for j in range(i * 700, i * 700 + 700)) + " ", True) for i in range(100)]
    rows = [(i, text * 3, learn) for i, text, learn in filler]
    rows += [(200 + i, f"x{i} y{i} z{i}", True) for i in range(20)] * 2
    rows += [(300, "x1 y1 z1", False), (301, "x1 y2 z3", False)]
    scores = model.score_texts(spark.createDataFrame(rows, "doc_id long, text string, part boolean"), "part")
    got = {r.doc_id: r.score for r in scores.where("doc_id >= 300").collect()}
    assert got[300] > got[301] + 2


def test_tables_without_learning_rows(spark):
    df = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert math.isfinite(model.score_texts(df, "doc_id > 1").first().score)
    assert model.score_texts(df.limit(0), "true").count() == 0


def test_held_out_texts_gain(spark, data_root):
    got = model.document_scores(spark, f"{data_root}/sf0.1").where("held_out")
    base, score = got.agg(F.sum("base_score"), F.sum("score")).first()
    assert score > base
