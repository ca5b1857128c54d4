"""User map and reduce functions."""


import pytest

from wordmill.operators import custom
from wordmill.operators.custom import Step, emit_nothing, flat_map, reduce_groups
from wordmill.plans.jobs import template_pairs, user_sum, user_word_pairs, word_frequency_spectrum


def test_template_map_emits_nothing(spark):
    df = spark.createDataFrame([('{"text": "hello"}',)], "value string")
    out = flat_map(df, emit_nothing, "key string, value int")
    assert out.collect() == [] and out.schema.simpleString() == "struct<key:string,value:int>"


def test_template_reduce_emits_nothing(spark):
    df = spark.createDataFrame([("hello", 1), ("hello", 2), ("hello", 3)], "key string, value int")
    out = reduce_groups(df, "key", "value", emit_nothing, "key string, value int")
    assert out.collect() == []


def test_template_job_keeps_pair_schema(spark):
    df = spark.createDataFrame([("x",)], "value string")
    assert template_pairs(df).schema.simpleString() == "struct<key:string,value:int>"


def test_reduce_with_and_without_combine(spark):
    rows = [("hello", 1), ("hello", 2), ("hello", 3), ("x", 2147483647), ("x", 1), ("", 0)]
    df = spark.createDataFrame(rows, "key string, value int").repartition(3)
    with_c = {r.key: r.total for r in user_sum(df, combine=True).collect()}
    without = {r.key: r.total for r in user_sum(df, combine=False).collect()}
    assert with_c == without == {"hello": 6, "x": 2147483648, "": 0}


def test_cleanup_emits_once_per_task(spark):
    df = spark.createDataFrame([(i,) for i in range(10)], "v int").repartition(4)
    out = flat_map(df, lambda rec: [], "n int", setup=lambda: 0, cleanup=lambda state: [(1,)])
    assert out.count() == df.rdd.getNumPartitions()


def test_user_tokenizer(spark):
    df = spark.createDataFrame([(1, "don't stop"), (2, "")], "line_id long, value string")
    assert [tuple(r) for r in user_word_pairs(df).collect()] == [(1, "don", 1), (1, "stop", 1)]


def test_side_file_stop_list(spark, scratch):
    import re

    from wordmill.operators.side import with_side_data

    # B1 as a join: the stop list as a small table, anti-joined.
    lines = spark.createDataFrame([("the cat and dog",)], "value string")
    from wordmill.operators.aggregate import word_count

    stops = spark.createDataFrame([("the",), ("and",)], "word string")
    kept = with_side_data(word_count(lines), stops, "word", "left_anti")
    assert sorted(r.word for r in kept.collect()) == ["cat", "dog"]

    # U1 with a side file shipped to every task and loaded once in setup.
    path = f"{scratch}/stop.txt"
    with open(path, "w") as fh:
        fh.write("the\nand\n")

    def load(paths):
        with open(paths[0]) as fh:
            return {w.strip() for w in fh}

    stop_words = {}

    def setup(paths):
        stop_words["s"] = load(paths)
        return None

    def emit(rec):
        for w in re.findall("[A-Za-z]{3,}", rec["value"]):
            if w not in stop_words["s"]:
                yield (w,)

    out = flat_map(lines, emit, "word string", setup=setup, files=[path])
    assert sorted(r.word for r in out.collect()) == ["cat", "dog"]


def test_nulls_in_integer_columns(spark):
    df = spark.createDataFrame([("a", 1), ("b", 2)], "key string, value int")
    big = 2**53 + 1
    rows = flat_map(df, lambda rec: [(rec["key"], None), (rec["key"], big)], "key string, n bigint").collect()
    assert sorted((r.key, r.n or 0) for r in rows) == [("a", 0), ("a", big), ("b", 0), ("b", big)]
    out = reduce_groups(df, "key", "value", lambda k, vs: [(k, None)], "key string, n int").collect()
    assert sorted(tuple(r) for r in out) == [("a", None), ("b", None)]


def test_user_code_gets_exact_values(spark):
    big = 2**53 + 1
    df = spark.createDataFrame([("a", big), ("a", None), (None, 1), (None, None)], "key string, value bigint")
    seen = flat_map(df, lambda rec: [(repr((rec["key"], rec["value"])),)], "seen string").collect()
    assert sorted(r.seen for r in seen) == sorted(repr(p) for p in [("a", big), ("a", None), (None, 1), (None, None)])
    for combine in (None, lambda k, vs: vs):
        groups = reduce_groups(df, "key", "value", lambda k, vs: [(k, repr(sorted(vs, key=str)))], "key string, seen string",
                               combine=combine).collect()
        assert {r.key: r.seen for r in groups} == {"a": f"[{big}, None]", None: "[1, None]"}


def test_not_a_number_is_one_group(spark):
    df = spark.createDataFrame([(float("nan"), 1), (float("nan"), 2), (1.0, 3)], "key double, value int").repartition(3)
    groups = reduce_groups(df, "key", "value", lambda k, vs: [(sum(vs),)], "total int").collect()
    assert sorted(r.total for r in groups) == [3, 3]


def test_map_gets_what_setup_returned(spark):
    df = spark.createDataFrame([(i,) for i in range(10)], "v int").repartition(4)
    out = flat_map(df, lambda rec, seen: seen.append(rec["v"]) or (), "n int", setup=list, cleanup=lambda seen: [(sum(seen),)])
    assert sum(r.n for r in out.collect()) == 45


def test_reduce_setup_and_cleanup_run_per_task(spark):
    keys = 60
    df = spark.createDataFrame([(str(i % keys), i) for i in range(600)], "key string, value int").repartition(5)

    def gather(k, vs, groups):
        groups.append(k)
        return [(k, sum(vs))]

    out = reduce_groups(df, "key", "value", gather, "key string, n int", setup=list,
                        cleanup=lambda groups: [("groups", len(groups))] if groups else []).collect()
    ends = [r.n for r in out if r.key == "groups"]
    assert sum(ends) == keys and len(ends) < keys
    assert {r.key: r.n for r in out if r.key != "groups"} == {str(k): sum(range(k, 600, keys)) for k in range(keys)}


@pytest.mark.parametrize("held", [4, 100_000])
def test_combine_has_its_own_setup_and_cleanup(spark, monkeypatch, held):
    monkeypatch.setattr(custom, "COMBINE_ROWS", held)
    df = spark.createDataFrame([(str(i % 7), i) for i in range(300)], "key string, value int").repartition(3)

    def add(k, vs, calls):
        calls.append(k)
        return [sum(vs)]

    combine = Step(add, list, lambda calls: [("combined", min(len(calls), 1))])
    out = reduce_groups(df, "key", "value", lambda k, vs: [(k, sum(vs))], "key string, n int", combine=combine).collect()
    assert {r.key: r.n for r in out} == {str(k): sum(range(k, 300, 7)) for k in range(7)} | {"combined": 3}


def test_word_frequency_spectrum_of_words_across_tasks(spark):
    lines = spark.createDataFrame([("one two",), ("two three Two",), ("",), (None,), ("two three, an",)], "value string").repartition(4)
    for combine in (True, False):
        out = word_frequency_spectrum(lines, combine).collect()
        assert sorted(tuple(r) for r in out) == [(1, 2), (2, 1), (3, 1)]
