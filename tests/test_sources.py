"""Line files, trees, offsets and key/value record files."""

import gzip
import random
import os

import pytest

from wordmill.sinks.sequence import write_sequence_file
from wordmill.sources.sequence import read_sequence_file, read_sequence_records


def _write(path, data: bytes):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)


def test_sequence_round_trip(spark, scratch):
    rows = [("hello", 6), (" spaced ", 1), ("", 0), ("é", -3)]
    df = spark.createDataFrame(rows, "key string, value bigint")
    write_sequence_file(df, f"{scratch}/seq")
    back = sorted(tuple(r) for r in read_sequence_file(spark, f"{scratch}/seq").collect())
    assert back == sorted(rows)
    part = sorted(p for p in os.listdir(f"{scratch}/seq") if p.startswith("part-"))[0]
    with open(f"{scratch}/seq/{part}", "rb") as fh:
        head = fh.read(120)
    assert b"org.apache.hadoop.io.Text" in head and b"org.apache.hadoop.io.IntWritable" in head
    recs = read_sequence_records(spark, f"{scratch}/seq").collect()
    assert sorted((r.key, r.value) for r in recs) == sorted(rows)


def test_sequence_overflow_fails(spark, scratch):
    df = spark.createDataFrame([("big", 2147483648)], "key string, value bigint")
    with pytest.raises(Exception):
        write_sequence_file(df, f"{scratch}/over")


def test_empty_sequence_output(spark, scratch):
    df = spark.createDataFrame([], "key string, value bigint")
    write_sequence_file(df, f"{scratch}/empty")
    assert read_sequence_file(spark, f"{scratch}/empty").count() == 0


def test_record_numbers_of_files_read_in_many_splits(spark, scratch):
    rows = [(f"k{i:05d}", i) for i in range(50_000)]
    write_sequence_file(spark.createDataFrame(rows, "key string, value int").coalesce(1), f"{scratch}/one/a")
    write_sequence_file(spark.createDataFrame(rows[:7], "key string, value int").coalesce(1), f"{scratch}/one/b")
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set("mapreduce.input.fileinputformat.split.maxsize", "20000")
    try:
        records = read_sequence_records(spark, f"{scratch}/one")
        got = records.collect()
        tasks = read_sequence_file(spark, f"{scratch}/one/a").rdd.getNumPartitions()
    finally:
        conf.unset("mapreduce.input.fileinputformat.split.maxsize")
    assert tasks > 4
    for folder, expected in (("a", rows), ("b", rows[:7])):
        mine = sorted((r.record_no, r.key, r.value) for r in got if f"/one/{folder}/" in r.source_path)
        assert mine == [(i, k, v) for i, (k, v) in enumerate(expected)]


def test_small_record_files_share_tasks_and_are_read_once(spark, scratch):
    rows = [(f"k{i:03d}", i) for i in range(200)]
    write_sequence_file(spark.createDataFrame(rows, "key string, value int").repartition(40), f"{scratch}/many")
    records = read_sequence_file(spark, f"{scratch}/many")
    assert records.rdd.getNumPartitions() < 20
    assert sorted(map(tuple, records.collect())) == rows
    numbered = read_sequence_records(spark, f"{scratch}/many")
    assert "Join" not in numbered._jdf.queryExecution().toString()
    found = numbered.collect()
    assert sorted((r.key, r.value) for r in found) == rows
    by_file = {}
    for r in found:
        by_file.setdefault(r.source_path, []).append(r.record_no)
    assert all(sorted(numbers) == list(range(len(numbers))) for numbers in by_file.values())


def test_overwriting_record_input_is_refused(spark, scratch):
    from wordmill.sinks.guard import OverwritesInputError

    rows = [("keep", 1)]
    write_sequence_file(spark.createDataFrame(rows, "key string, value bigint"), f"{scratch}/rec")
    df = read_sequence_file(spark, f"{scratch}/rec")
    with pytest.raises(OverwritesInputError):
        write_sequence_file(df, f"{scratch}/rec", mode="overwrite")
    assert [tuple(r) for r in read_sequence_file(spark, f"{scratch}/rec").collect()] == rows


def _offsets_of(data: bytes):
    """Plain-Python truth: (offset, text) of each LF-ended line, mark dropped.

    A file that holds nothing but the mark has no lines, like an empty file.
    """
    if data in (b"", "\ufeff".encode()):
        return []
    out, pos = [], 0
    for i, raw in enumerate(data.split(b"\n")):
        if pos == len(data) and i > 0:
            break
        text = raw.decode()
        out.append((pos, text[1:] if i == 0 and text.startswith("﻿") else text))
        pos += len(raw) + 1
    return out


def test_record_files_share_tasks_though_each_record_tells_its_file(spark, scratch):
    rows = [("é" * 100 if i % 7 == 0 else f"k{i:03d}", i - 100) for i in range(400)]
    df = spark.createDataFrame(rows, "key string, value int")
    write_sequence_file(df.repartition(60), f"{scratch}/runs/a b,c/plain")
    before = read_sequence_records(spark, f"{scratch}/runs")
    assert before.rdd.getNumPartitions() < 20
    assert sorted((r.key, r.value) for r in before.collect()) == sorted(rows)
    # Compressed files stand beside them.
    df.coalesce(1).rdd.map(tuple).saveAsNewAPIHadoopFile(
        f"{scratch}/runs/a b,c/packed", "org.apache.hadoop.mapreduce.lib.output.SequenceFileOutputFormat",
        "org.apache.hadoop.io.Text", "org.apache.hadoop.io.IntWritable",
        conf={"mapreduce.output.fileoutputformat.compress": "true", "mapreduce.output.fileoutputformat.compress.type": "BLOCK"})
    found = read_sequence_records(spark, f"{scratch}/runs").collect()
    assert sorted((r.key, r.value) for r in found) == sorted(rows + rows)
    packed = sorted((r.record_no, r.key, r.value) for r in found if "/packed/" in r.source_path)
    assert packed == [(i, *row) for i, row in enumerate(rows)]
