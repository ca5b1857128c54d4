import random

from wordmill.llm.shingle_join import _merged, shingle_components


def _brute(rows, width=5):
    sets = {}
    for i, (_, text) in enumerate(rows):
        for c in "\t\n\v\f\r":
            text = (text or "").replace(c, " ")
        words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text).split(" ") if w]
        n = max(len(words) - width + 1, min(len(words), 1))
        sets[i] = {tuple(words[k:k + width]) for k in range(n)}
    parent = list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in sets:
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                parent[root(i)] = root(j)
    least = {}
    for i, (doc, _) in enumerate(rows):
        if doc is not None:
            least[root(i)] = min(doc, least.get(root(i), doc))
    return sorted(((doc, len(sets[i]), least.get(root(i))) for i, (doc, _) in enumerate(rows)), key=repr)


def _got(spark, rows):
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, n_shingles string, key int")
    return sorted((tuple(r) for r in shingle_components(df).collect()), key=repr)


def test_matches_all_pairs(spark):
    rng = random.Random(5)
    vocab = [f"w{i}" for i in range(3000)]
    rows, doc = [], 0
    passage = rng.choices(vocab, k=40)
    for group in range(25):
        base = rng.choices(vocab, k=rng.choice([3, 4, 7, 8, 9, 12, 60, 150]))
        for _ in range(rng.choice([1, 2, 3, 30 if group % 5 == 0 else 4])):
            words = list(base)
            for _ in range(rng.choice([0, 1, 1, 2, 4])):
                words[rng.randrange(len(words))] = rng.choice(vocab)
            if rng.random() < 0.2:
                words += passage
            rows.append((doc := doc + rng.randint(1, 5), " ".join(words)))
    rng.shuffle(rows)
    assert _got(spark, rows) == _brute(rows)


def test_many_heavily_edited_copies(spark):
    """Made-up copies of one text with 0 to 9 changed words: some link to all, some to few or none."""
    rng = random.Random(8)
    base = [f"w{i}" for i in range(120)]
    rows = []
    for doc in range(260):
        words = list(base)
        for place in rng.sample(range(120), rng.choice([1, 2, 3, 4, 5, 7, 9])):
            # Half of the changes are common to several copies.
            words[place] = rng.choice(["x", "y"]) if rng.random() < 0.5 else f"new{doc}-{place}"
        rows.append((doc, " ".join(words)))
    assert _got(spark, rows) == _brute(rows)


def test_all_sets_linked_to_a_pivot_become_one_component(spark):
    """Also those with smaller keys than the pivot; else they are compared pair by pair later."""
    components = spark.createDataFrame([(key, key) for key in (1, 2, 3, 5, 7, 9)], "key long, component long")
    links = spark.createDataFrame([(1, 5), (2, 5), (3, 5), (5, 9)], "a long, b long")
    assert {tuple(r) for r in _merged(components, links).collect()} == {(1, 1), (2, 1), (3, 1), (5, 1), (7, 7), (9, 1)}


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, "One two"), (5, "one\x0btwo"), (5, "one two"), (6, "É a b c d e"),
            (7, "é a b c d e"), (None, "one TWO"), (8, "a " * 200_000), (9, "A " * 7), (10, "one two")]
    assert _got(spark, rows) == _brute(rows)


def test_empty_table(spark):
    assert _got(spark, []) == []
