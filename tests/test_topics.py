"""Topics learnt from made-up tweets about two subjects."""

import numpy as np

from wordmill.plans import topics


def _lines(spark):
    subjects = (("harbour", "vessel", "anchor", "sailor"), ("oven", "flour", "butter", "pastry"))
    rows = [(i, f'{{"id": {i}, "user": {{"id": 1}}, "text": "the {" ".join(subjects[i % 2])} {subjects[i % 2][i % 4]}"}}')
            for i in range(60)]
    return spark.createDataFrame(rows + [(60, '{"id": 60, "user": {"id": 1}, "text": ""}')], "line_id long, value string")


def test_tweets_of_a_subject_share_a_topic(spark):
    rows = {r.tweet_id: r for r in topics.tweet_topic_mixtures(_lines(spark), k=2).collect()}
    assert len(rows) == 61
    even, odd = ({rows[i].topic for i in range(start, 60, 2)} for start in (0, 1))
    assert len(even) == len(odd) == 1 and even != odd
    assert all(abs(sum(rows[i].mixture) - 1) < 1e-6 for i in range(60))


def test_strongest_terms_are_words_of_one_subject(spark):
    terms = {}
    for r in topics.topic_terms(_lines(spark), k=2, n_terms=4).collect():
        terms.setdefault(r.topic, set()).add(r.term)
    assert sorted(map(sorted, terms.values())) == [["anchor", "harbour", "sailor", "vessel"], ["butter", "flour", "oven", "pastry"]]


def test_texts_are_inferred_together_as_if_alone():
    rng = np.random.default_rng(3)
    sizes = rng.integers(1, 12, 50)
    beta, weights, alpha = rng.random((sizes.sum(), 3)) ** 6, rng.random(sizes.sum()) * 4, np.array([0.2, 0.5, 0.1])
    ends = np.cumsum(sizes)
    alone = [topics._mixtures(beta[e - n:e], alpha, weights[e - n:e], sizes[i:i + 1])[0] for i, (n, e) in enumerate(zip(sizes, ends))]
    together = topics._mixtures(beta, alpha, weights, sizes)
    # A settled text may be followed a little further while others still move.
    assert np.allclose(together, alone, atol=0.05)
    assert np.allclose(together.sum(axis=1) - alpha.sum(), np.add.reduceat(weights, ends - sizes))


def test_exponential_of_digamma():
    # digamma(1) and digamma(1/2) from Euler's constant, others by digamma(x + 1) = digamma(x) + 1/x.
    euler = 0.5772156649015329
    known = {0.5: -euler - 2 * np.log(2), 1.0: -euler, 1.5: 2 - euler - 2 * np.log(2), 4.0: 11 / 6 - euler}
    got = topics._exp_digamma(np.array(list(known), np.float32))
    assert got.dtype == np.float32
    assert np.allclose(got, np.exp(list(known.values())), rtol=3e-6)


def test_one_very_long_text_among_short_ones():
    """Short texts aren't filled up to the size of the long one, which would take 40 GB here."""
    sizes = np.array([2] * 40_000 + [120_000])
    beta, weights = np.tile([[0.9, 0.1], [0.8, 0.3]], (sizes.sum() // 2, 1)), np.ones(sizes.sum())
    found = topics._mixtures(beta, np.array([0.5, 0.5]), weights, sizes)
    assert np.allclose(found.sum(axis=1), sizes + 1, rtol=1e-3)


def test_tweets_without_words_have_no_terms(spark):
    lines = spark.createDataFrame([(i, f'{{"id": {i}, "user": {{"id": 1}}, "text": ""}}') for i in range(3)], "line_id long, value string")
    assert topics.topic_terms(lines, k=2).collect() == []
