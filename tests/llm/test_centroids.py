import hashlib
import math
import random

import numpy as np
import pytest

from wordmill.llm import centroids


def _plain(rows, count=8, rounds=10):
    """The same clustering in plain Python."""
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    start = sorted(kept, key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))
    centres = [v for _, v in start[:count]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centres))

    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        for i, vs in groups.items():
            centres[i] = [sum(x) // len(vs) for x in zip(*vs)]
    found = [(i, *nearest(v)) for i, v in kept]
    total = sum(d for _, d, _ in found)
    return sorted((i, c, d, sum(e for _, e, o in found if o == c), total,
                   hashlib.sha256(",".join(map(str, centres[c])).encode()).hexdigest()) for i, d, c in found)


def _run(spark, path, rows):
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(3).write.parquet(f"{path}/embeddings.parquet")
    return sorted(tuple(r) for r in centroids.embedding_clusters(spark, str(path)).collect())


@pytest.mark.parametrize("scale", [0.2, 90_000.0])
def test_matches_plain_clustering(spark, tmp_path, scale):
    rng = random.Random(2)
    scale /= 1 if scale < 1 else 1024
    rows = [(i, [float(np.float32(rng.gauss(i % 5, 1) * scale)) for _ in range(64)]) for i in range(150)]
    rows += [rows[3]] * 20 + [(500, None), (501, [1.0] * 63), (502, [None] + [1.0] * 63), (503, [math.nan] * 64),
                              (504, [-math.inf] + [0.0] * 63), (505, []), (506, [-0.0001] * 64)]
    assert _run(spark, tmp_path, rows) == _plain(rows)


def test_few_vectors_and_none(spark, tmp_path):
    rows = [(1, [0.5] * 64), (2, [-0.5] * 64), (2, [-0.5] * 64)]
    assert _run(spark, tmp_path / "few", rows) == _plain(rows)
    assert _run(spark, tmp_path / "none", [(1, None)]) == []


def test_products_of_planes():
    rng = np.random.default_rng(1)
    a, b = rng.integers(-2**20, 2**20, (50, 64)), rng.integers(-2**20, 2**20, (9, 64))
    a[0], b[0] = -2**20, 2**20 - 1
    pa, pb = centroids.pack(a, 21), centroids.pack(b, 21)
    assert (centroids.products(pa, pb) == a @ b.T).all() and (centroids.norms(pa) == (a * a).sum(1)).all()
    assert (centroids.unpacked_sum(pa) == a.sum(0)).all()
