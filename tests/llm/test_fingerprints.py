import random
from collections import Counter

from pyspark.sql import functions as F

from wordmill.llm import fingerprints as marks


def test_equal_samples_follow_the_weighted_similarity(spark):
    rng = random.Random(6)
    vocab = ["".join(rng.choices("abcdefgh", k=rng.randint(1, 9))) for _ in range(60)]
    rows, expected = [], []
    for pair in range(150):
        a = rng.choices(vocab, k=80)
        b = a[:rng.randint(0, 80)] + rng.choices(vocab, k=rng.randint(1, 60))
        rows += [(pair, 0, " ".join(a)), (pair, 1, "\n".join(b).upper())]
        x, y = (Counter(w for w in t for _ in w) for t in (a, b))
        expected.append(sum((x & y).values()) / sum((x | y).values()))
    texts = spark.createDataFrame(rows, "pair long, side int, text string")
    got = marks.fingerprints(texts, ["pair", "side"])
    both = got.where("side = 0").select("pair", F.col("fingerprint").alias("a")).join(
        got.where("side = 1").select("pair", F.col("fingerprint").alias("b")), "pair")
    near = {r[0]: r[1] for r in both.select("pair", marks.likeness("a", "b")).collect()}
    errors = [near[i] - e for i, e in enumerate(expected)]
    assert abs(sum(errors) / len(errors)) < 0.02
    assert sum(e * e for e in errors) / len(errors) < 1.3 * 0.25 / marks.SAMPLES


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, " \n"), (4, "A b"), (5, "a\tB"), (6, "a " * 300_000)]
    df = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, fingerprint int")
    got = {r.doc_id: tuple(r.fingerprint) for r in marks.fingerprints(df, ["doc_id"]).collect()}
    assert len(got) == 6 and all(len(f) == marks.SAMPLES for f in got.values())
    assert got[1] == got[2] == got[3] and got[4] == got[5] != got[6]
    assert marks.fingerprints(df.limit(0), ["doc_id"]).count() == 0
