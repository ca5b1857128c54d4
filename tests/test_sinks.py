"""Key/value text output, save modes and the input guard."""

import os

import pytest

from wordmill.plans.jobs import null_output_totals, read_shard_files, run_sharded_word_count
from wordmill.sinks.guard import OutputExistsError
from wordmill.sinks.text import write_key_value_text


def _read_all(path):
    out = b""
    for p in sorted(os.listdir(path)):
        if p.startswith("part-"):
            with open(os.path.join(path, p), "rb") as fh:
                out += fh.read()
    return out


def test_exact_bytes(spark, scratch):
    df = spark.createDataFrame([("hello", 6)], "key string, value bigint").coalesce(1)
    write_key_value_text(df, f"{scratch}/o")
    assert _read_all(f"{scratch}/o") == b"hello\t6\n"


def test_keys_written_unchanged(spark, scratch):
    rows = [('say "hi"', 1), ("  padded ", 2), ("", 3), ("a,b", 4)]
    write_key_value_text(spark.createDataFrame(rows, "key string, value bigint").coalesce(1), f"{scratch}/o")
    lines = _read_all(f"{scratch}/o").decode().split("\n")[:-1]
    assert sorted(lines) == sorted(f"{k}\t{v}" for k, v in rows)


def test_empty_output_succeeds(spark, scratch):
    write_key_value_text(spark.createDataFrame([], "key string, value bigint"), f"{scratch}/o")
    assert os.path.exists(f"{scratch}/o/_SUCCESS")


def test_existing_output_refused_then_replaced(spark, scratch):
    df1 = spark.createDataFrame([("old", 1)], "key string, value bigint")
    df2 = spark.createDataFrame([("new", 2)], "key string, value bigint")
    write_key_value_text(df1, f"{scratch}/o")
    with pytest.raises(OutputExistsError):
        write_key_value_text(df2, f"{scratch}/o")
    assert _read_all(f"{scratch}/o") == b"old\t1\n"
    write_key_value_text(df2, f"{scratch}/o", mode="overwrite")
    assert _read_all(f"{scratch}/o") == b"new\t2\n"


def test_discard_reports_totals(spark):
    df = spark.createDataFrame([("the cat the",), ("dog",)], "value string")
    assert null_output_totals(df) == {"distinct_words": 3, "words": 4}


def test_sharded_output(spark, scratch):
    from tests.test_java_hash import java_hash

    words = ["Apple", "Zebra", "apple", "zebra", "éa", "hello", "text", "analytics", "Hadoop", "the", "and"]
    df = spark.createDataFrame([(" ".join(words),)], "value string")
    run_sharded_word_count(df, f"{scratch}/s", n_shards=4)
    rows = read_shard_files(spark, f"{scratch}/s").collect()
    assert sorted(r.word for r in rows) == sorted(w for w in words if len(w) >= 3 and w.isascii())
    for r in rows:
        assert r.shard == java_hash(r.word) % 4
    for shard in {r.shard for r in rows}:
        in_file = [r.word for r in sorted(rows, key=lambda r: r.pos) if r.shard == shard]
        assert in_file == sorted(in_file, key=lambda w: w.encode())


from hypothesis import given, settings, strategies as st

_KEYS = st.text(alphabet=st.characters(blacklist_categories=("Cs",), blacklist_characters="\t\n\r"), max_size=15)


@settings(max_examples=10, deadline=None)
@given(st.dictionaries(_KEYS, st.integers(-2**31, 2**31 - 1), max_size=12))
def test_text_round_trip_is_lossless(spark, tmp_path_factory, rows):
    from wordmill.sinks.text import read_key_value_text

    out = str(tmp_path_factory.mktemp("kv")) + "/o"
    df = spark.createDataFrame(list(rows.items()), "key string, value bigint")
    write_key_value_text(df, out)
    assert {r.key: r.value for r in read_key_value_text(spark, out).collect()} == rows


@settings(max_examples=10, deadline=None)
@given(st.dictionaries(st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=15),
                       st.integers(-2**31, 2**31 - 1), max_size=12))
def test_sequence_round_trip_is_lossless(spark, tmp_path_factory, rows):
    from wordmill.sinks.sequence import write_sequence_file
    from wordmill.sources.sequence import read_sequence_file, read_sequence_records

    out = str(tmp_path_factory.mktemp("seq")) + "/o"
    df = spark.createDataFrame(list(rows.items()), "key string, value bigint")
    write_sequence_file(df, out)
    assert {r.key: r.value for r in read_sequence_file(spark, out).collect()} == rows
    assert {r.key: r.value for r in read_sequence_records(spark, out).collect()} == rows


def test_failed_replacement_keeps_the_old_records(spark, scratch):
    from wordmill.sinks.sequence import write_sequence_file
    from wordmill.sources.sequence import read_sequence_file

    out = f"{scratch}/counts"
    write_sequence_file(spark.createDataFrame([("old", 1)], "key string, value bigint"), out)
    with pytest.raises(Exception, match="32-bit"):
        write_sequence_file(spark.createDataFrame([("new", 2**31)], "key string, value bigint"), out, mode="overwrite")
    assert [tuple(r) for r in read_sequence_file(spark, out).collect()] == [("old", 1)]
    write_sequence_file(spark.createDataFrame([("new", 2)], "key string, value bigint"), out, mode="overwrite")
    assert [tuple(r) for r in read_sequence_file(spark, out).collect()] == [("new", 2)]
    # A tree read finds only the new records; the old ones stay in a folder that it skips.
    assert [tuple(r) for r in read_sequence_file(spark, scratch, recursive=True).collect()] == [("new", 2)]
