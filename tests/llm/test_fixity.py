import random

from wordmill.llm.fixity import compare_replicas

COLUMNS = "file string, offset long, record string, hash int"


def test_finds_all_damage(spark):
    # Records and their damage are made up for the test.
    rng = random.Random(1)
    rows = {(f"f{i % 3}", i * 7919): f"record {i}" for i in range(3000)}
    other = dict(rows)
    expected = []
    for key in rng.sample(sorted(rows), 40):
        expected.append((*key, "changed"))
        other[key] += "."
    for key in rng.sample([k for k in sorted(rows) if other[k] == rows[k]], 20):
        expected.append((*key, "missing"))
        del other[key]
    other["f1", 5], other["new", 2**40] = "x", "y"
    expected += [("f1", 5, "extra"), ("new", 2**40, "extra")]
    frame = lambda d: spark.createDataFrame([(*k, v, 0) for k, v in d.items()], COLUMNS)
    assert sorted(map(tuple, compare_replicas(frame(rows), frame(other)).collect())) == sorted(expected)


def test_odd_rows(spark):
    frame = lambda rows: spark.createDataFrame([(*r, 0) for r in rows], COLUMNS)
    a = [("f", 0, None), ("f", 9, "twice"), ("f", 9, "twice"), ("g", 1, "x" * 500_000), (None, 1, "a"), ("f", None, "a")]
    b = [("f", 0, ""), ("f", 9, "twice"), ("g", 1, "x" * 500_000), ("g", 1, "y")]
    assert sorted(map(tuple, compare_replicas(frame(a), frame(b)).collect())) == [("f", 9, "changed"), ("g", 1, "changed")]
    assert compare_replicas(frame(a), frame(a[::-1])).count() == 0
    assert compare_replicas(frame([]), frame([])).count() == 0
