"""Ranked text search against scores of all documents."""

import math
import random
import re
from collections import Counter

import pytest

from wordmill.operators.search import index_texts, query_words, search


def _all_scores(docs, queries, k):
    words = {i: [w.lower() for w in re.findall("[A-Za-z]{3,}", t or "")] for i, t in docs}
    words = {i: w for i, w in words.items() if w}
    mean = sum(map(len, words.values())) / max(len(words), 1)
    df = Counter(w for ws in words.values() for w in set(ws))
    out = []
    for q, text in queries:
        wanted = {w.lower() for w in re.findall("[A-Za-z]{3,}", text or "")}
        found = []
        for i, ws in words.items():
            if wanted & set(ws):
                tf = Counter(ws)
                s = sum(math.log(1 + (len(words) - df[w] + 0.5) / (df[w] + 0.5)) * tf[w] * 2.2
                        / (tf[w] + 1.2 * (0.25 + 0.75 * len(ws) / mean)) for w in wanted if tf[w])
                found.append((-round(s, 6), i))
        out += [(q, r, i, -s) for r, (s, i) in enumerate(sorted(found)[:k], 1)]
    return out


@pytest.mark.parametrize("seed, k", [(1, 10), (2, 3)])
def test_matches_scores_of_all_documents(spark, seed, k):
    rng = random.Random(seed)
    vocabulary = [f"w{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(300)]
    weights = [1 / (i + 1) for i in range(300)]
    docs = [(i, " ".join(rng.choices(vocabulary, weights, k=rng.choice([1, 5, 30, 200])))) for i in range(600)]
    docs += [(1000 + i, "waa wab wac rare") for i in range(40)] + [(2000, None), (2001, ""), (2002, "a 12 é"), (2003, "RARE!")]
    queries = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([1, 2, 8, 40])))) for i in range(25)]
    queries += [(100, "waa"), (101, "waa Rare RARE rare"), (102, "unknown"), (103, None), (104, ""), (105, "waa wab wac wad")]
    d = spark.createDataFrame(docs, "doc_id long, text string").repartition(4)
    q = spark.createDataFrame(queries + queries[:3], "query_id long, text string")
    expected = _all_scores(docs, queries, k)
    for index in (index_texts(d), index_texts(d, query_words(q))):
        got = sorted(tuple(r) for r in search(index, q, k).collect())
        assert [g[:3] for g in got] == [e[:3] for e in expected]
        assert all(abs(g[3] - e[3]) < 2e-6 for g, e in zip(got, expected))


def test_nothing_to_search(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "some words")], "query_id long, text string")
    assert search(index_texts(docs), queries).count() == 0
    assert search(index_texts(docs, query_words(queries.limit(0))), queries.limit(0)).count() == 0
