import random

import numpy as np
import pytest

from wordmill.llm import top_products as search


@pytest.mark.parametrize("values,chunk", [(240, 7), (1 << 22, 32)])
def test_matches_all_products(spark, monkeypatch, values, chunk):
    monkeypatch.setattr(search, "BLOCK_VALUES", values)
    monkeypatch.setattr(search, "CHUNK", chunk)
    rng = random.Random(3)
    rows = [(i, [rng.randint(-9, 9) for _ in range(6)]) for i in range(300)]
    rows += [(1000 + i, [5, 5, 5, 5, 5, 5]) for i in range(30)] + [(2000, []), (2001, [10**12, -10**6]), (2002, [3])]
    df = spark.createDataFrame(rows, "vec_id long, terms array<long>")
    queries = df.where("vec_id % 50 = 0 or vec_id > 1028")
    got = sorted(tuple(r) for r in search.top_products(df, queries, 7).collect())
    expected = []
    for q, a in rows:
        if q % 50 == 0 or q > 1028:
            best = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in rows if i != q)[:7]
            expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert got == sorted(expected)


def test_split_follows_the_score_to_beat():
    least, most = np.array([-9, -4, -1]), np.array([9, 4, 1])
    # Without the first term a score lies between -14 and -4, without the first two between -14 and -12.
    assert [search.essential_terms(least, most, b) for b in (None, -13, -12, -4, -3, 14)] == [3, 3, 3, 2, 1, 1]


def test_block_below_the_score_to_beat_is_left():
    rng = np.random.default_rng(5)
    matrix, query = rng.integers(-50, 50, (500, 12)), rng.integers(-50, 50, 12)
    scores = matrix @ query
    best = sorted(((int(s), i) for i, s in enumerate(scores)), key=lambda b: (-b[0], b[1]))
    ask = lambda beat: search.max_score(query, matrix.T.copy(), matrix.min(0), matrix.max(0), np.arange(500), -1, 5, beat)
    assert ask(None) == ask(best[4][0]) == best[:5]
    assert ask(best[1][0]) == best[:2]
    assert ask(10**9) == []


def test_few_rows(spark):
    df = spark.createDataFrame([(1, [1]), (2, [2])], "vec_id long, terms array<long>")
    assert [tuple(r) for r in search.top_products(df, df.where("vec_id = 1")).collect()] == [(1, 1, 2, 2)]
    assert search.top_products(df.limit(0), df.limit(0)).count() == 0


def test_odd_vectors(spark, tmp_path):
    rows = [(0, [0.5, -0.25]), (0, [0.5, -0.25]), (1, None), (2, [None, 1.0]), (3, [float("nan"), 1.0]),
            (4, [float("inf"), 1.0]), (None, [1.0, 1.0]), (5, [-0.0001, 1.0])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = search.nearest_embeddings(spark, str(tmp_path)).collect()
    assert [tuple(r) for r in got] == [(0, 1, 5, 512 * -1 - 256 * 1024)]
