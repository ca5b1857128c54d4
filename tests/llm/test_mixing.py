import random

import pytest
from pyspark.sql import functions as F

from wordmill.llm.mixing import flattened_shares, mixing_probabilities, rake, with_topic


def test_weights_meet_the_targets(spark):
    rng = random.Random(1)
    cells = spark.createDataFrame([(s, g, rng.randint(1, 5000)) for s in ("a", "b", "c", None) for g in ("x", "y")],
                                  "source string, lang string, tokens long")
    targets = {"source": spark.createDataFrame([("a", 0.1), ("b", 0.2), ("c", 0.3), (None, 0.4)], "source string, share double"),
               "lang": spark.createDataFrame([("x", 0.75), ("y", 0.25)], "lang string, share double")}
    raked = rake(cells, targets).withColumn("w", F.col("tokens") * F.col("weight"))
    total = raked.agg(F.sum("w")).first()[0]
    for name, shares in targets.items():
        got = {r[0]: r[1] / total for r in raked.groupBy(name).agg(F.sum("w")).collect()}
        assert all(abs(got[r[0]] - r[1]) < 1e-5 for r in shares.collect())


def _shares(spark, counts, rows, columns):
    cells = spark.createDataFrame([(i, j, n) for i, row in enumerate(counts) for j, n in enumerate(row) if n], "a int, b int, tokens long")
    targets = {name: spark.createDataFrame(list(enumerate(shares)), f"{name} int, share double") for name, shares in (("a", rows), ("b", columns))}
    raked = rake(cells, targets).withColumn("w", F.col("tokens") * F.col("weight"))
    total = raked.agg(F.sum("w")).first()[0]
    return [[r[1] / total for r in raked.groupBy(n).agg(F.sum("w")).orderBy(n).collect()] for n in targets]


def test_sparse_tables_fit_after_many_rounds(spark):
    rows, columns = [0.35, 0.35, 0.3], [0.2, 0.4, 0.4]
    got = _shares(spark, [[5000, 3, 0], [2, 4000, 1], [0, 5, 90000]], rows, columns)
    assert all(abs(x - y) < 1e-5 for xs, ys in zip(got, (rows, columns)) for x, y in zip(xs, ys))


def test_targets_that_cannot_be_met_are_reported(spark):
    with pytest.warns(UserWarning, match="cannot be met"):
        _shares(spark, [[10, 0], [0, 10]], [0.9, 0.1], [0.1, 0.9])


def test_kept_tokens_have_the_target_shares(spark):
    rng = random.Random(2)
    rows = [(i, "w " * rng.randint(1, 30), "hot" if i % 3 else f"s{i % 7}", rng.choice(["en", "de"])) for i in range(9000)]
    df = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, source string, lang string, weight int")
    most = {"source": 0.25, "lang": 0.5}
    got = mixing_probabilities(df, most).cache()
    assert got.count() == len(rows)
    want = {r[0]: r[1] for r in flattened_shares(got.select("source", "tokens"), "source", 0.25).collect()}
    kept = got.where("kept")
    total = kept.agg(F.sum("tokens")).first()[0]
    for source, n in kept.groupBy("source").agg(F.sum("tokens")).collect():
        assert abs(n / total - want[source]) < 0.03


def test_odd_rows(spark):
    rows = [(1, None, None, None), (1, None, None, None), (None, "", "a", "x"), (3, "a|b\tc|d", "a", None), (4, "x " * 200_000, "b", "x")]
    df = with_topic(spark.createDataFrame(rows, "doc_id long, text string, source string, lang string"))
    got = mixing_probabilities(df).collect()
    assert sorted((r.doc_id or 0, r.tokens) for r in got) == [(0, 1), (1, 1), (1, 1), (3, 2), (4, 200_001)]
    assert all(0 <= r.probability <= 1 for r in got)
    assert mixing_probabilities(df.limit(0)).count() == 0
