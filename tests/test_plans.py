"""Plan shape: JVM-only operators, pruned scans and map-side aggregation."""

import gzip
import os
from wordmill.operators.aggregate import sum_by_key, word_count

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_word_count_stays_in_the_jvm(spark, data_root):
    lines = spark.read.parquet(f"{data_root}/sf0.001/text_lines.parquet")
    plan = _plan(word_count(lines))
    assert not any(p in plan for p in PYTHON_NODES)
    assert "partial_count" in plan


def test_scan_reads_only_needed_columns(spark, data_root):
    records = spark.read.parquet(f"{data_root}/sf0.001/kv_records.parquet")
    plan = _plan(sum_by_key(records))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<key:string,value:int>" in scan


def test_side_lookup_is_a_broadcast_join_without_python(spark, data_root):
    from wordmill.operators.side import with_side_data

    lines = spark.read.parquet(f"{data_root}/sf0.001/text_lines.parquet")
    side = spark.read.parquet(f"{data_root}/sf0.001/side_words.parquet").select("word", "list_name")
    plan = _plan(with_side_data(word_count(lines), side, "word"))
    assert "BroadcastHashJoin" in plan
    assert not any(p in plan for p in PYTHON_NODES)


def test_oversized_side_is_not_broadcast(spark, data_root):
    from wordmill.operators.side import bounded_broadcast

    side = spark.read.parquet(f"{data_root}/sf0.001/side_words.parquet").select("word", "list_name")
    lines = spark.read.parquet(f"{data_root}/sf0.001/text_lines.parquet")
    joined = word_count(lines).join(bounded_broadcast(side, max_rows=10), "word")
    planned = joined._jdf.queryExecution().sparkPlan().toString()
    assert "SortMergeJoin" in planned and "BroadcastHashJoin" not in planned


def test_dedupe_limits_copies_before_the_shuffle(spark, data_root):
    from wordmill.functions.tweets import tweets

    lines = spark.read.parquet(f"{data_root}/sf0.001/tweet_lines.parquet")
    plan = _plan(tweets(lines))
    assert plan.count("WindowGroupLimit") >= 2


def test_word_counts_keep_only_words_in_memory(spark):
    from wordmill.plans.tweet_reports import count_lower_words

    texts = ["Rain rain fell", "rain", "", "fell Fell FELL"]
    rows = [(i, f'{{"id": {i}, "user": {{"id": 1}}, "text": "{t}"}}') for i, t in enumerate(texts)]
    counts = count_lower_words(spark.createDataFrame(rows, "line_id long, value string"))
    assert sorted(map(tuple, counts.collect())) == [("fell", 4, 2), ("rain", 3, 2)]
    grouped = [line for line in _plan(counts).splitlines() if "Aggregate(keys=" in line]
    assert grouped and not any("tweet_id" in line.split("functions=")[0] for line in grouped)
