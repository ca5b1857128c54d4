"""End-to-end jobs: read, count, lay out and write, with safe save modes.

Each ``run_*`` function takes input and output paths, refuses an existing
output unless ``mode="overwrite"``, never writes over its own input, and lets
every failure propagate to the caller.  The ``(spark, data_dir)`` functions run
a job over the named tables and write into a fresh folder below the session's
``spark.checkpoint.dir``, returning what the job wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.json_text import json_text
from ..functions.words import ASCII_WORD
from ..operators.aggregate import word_count
from ..operators.custom import Step, emit_nothing, flat_map, map_reduce, reduce_groups
from ..operators.layout import shard_by_key, sort_within_shards
from ..operators.side import bounded_broadcast
from ..session import fresh_dir
from ..sinks.noop import discard
from ..sinks.sequence import write_sequence_file
from ..sinks.text import read_key_value_text, write_key_value_text
from ..sources.sequence import read_sequence_file
from ..sources.tables import table
from ..sources.text import read_lines, read_tree


def _require(**paths) -> None:
    for name, p in paths.items():
        if not p:
            raise ValueError(f"missing {name} path")


def count_words_to_text(df: DataFrame, output_path: str, mode: str = "errorifexists",
                        text: str = "value", pattern: str = ASCII_WORD) -> str:
    """Count the words of ``text`` and write ``word<TAB>count`` lines; returns the path."""
    write_key_value_text(word_count(df, text, pattern), output_path, "word", "cnt", mode)
    return output_path


def run_word_count(spark: SparkSession, input_path: str, output_path: str, mode: str = "errorifexists") -> str:
    """The word count job: line files in, ``word<TAB>count`` text out."""
    _require(input=input_path, output=output_path)
    return count_words_to_text(read_lines(spark, input_path), output_path, mode)


def run_tree_word_count(spark: SparkSession, root: str, output_path: str, mode: str = "errorifexists") -> str:
    """Word count over every non-hidden file of a directory tree."""
    _require(input=root, output=output_path)
    return count_words_to_text(read_tree(spark, root), output_path, mode)


def run_tweet_tree_word_count(spark: SparkSession, root: str, output_path: str, mode: str = "errorifexists") -> str:
    """Word count of tweet bodies over a tree of collected stream files."""
    _require(input=root, output=output_path)
    texts = read_tree(spark, root).select(json_text("value").alias("value"))
    return count_words_to_text(texts, output_path, mode)


def read_counts(spark: SparkSession, path: str) -> DataFrame:
    """A written ``word<TAB>count`` folder as ``word string, cnt bigint``."""
    kv = read_key_value_text(spark, path, "bigint")
    return kv.select(F.col("key").alias("word"), F.col("value").alias("cnt"))


# ------------------------------------------------------------- jobs over tables

def word_count_tweet_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words of tweet bodies only: the ``text`` field of each JSON line."""
    lines = table(spark, data_dir, "tweet_lines")
    out = fresh_dir(spark, "word-count-tweets")
    count_words_to_text(lines.select(json_text("value").alias("value")), out)
    return read_counts(spark, out)


def stop_word_counts(lines: DataFrame, side_words: DataFrame) -> DataFrame:
    """Word counts without the words of the ``stop`` list (exact, case-sensitive match)."""
    stops = side_words.where(F.col("list_name") == "stop").select("word").distinct()
    counts = word_count(lines)
    return counts.join(bounded_broadcast(stops), "word", "left_anti")


def stop_word_filtered_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = table(spark, data_dir, "text_lines")
    side = table(spark, data_dir, "side_words")
    out = fresh_dir(spark, "word-count-stop")
    write_key_value_text(stop_word_counts(lines, side), out, "word", "cnt")
    return read_counts(spark, out)


def word_count_sequence_output_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts written as (Text, IntWritable) record files and read back."""
    lines = table(spark, data_dir, "text_lines")
    out = fresh_dir(spark, "word-count-seq")
    write_sequence_file(word_count(lines), out, "word", "cnt")
    back = read_sequence_file(spark, out)
    return back.select(F.col("key").alias("word"), F.col("value").alias("cnt"))


def shard_sorted(counts: DataFrame, n_shards: int = 7, key: str = "word") -> DataFrame:
    """Place each row in partition = Java hash shard of ``key``, sorted by key bytes."""
    return sort_within_shards(shard_by_key(counts, key, n_shards), key)


def run_sharded_word_count(lines: DataFrame, output_path: str, n_shards: int = 7,
                           mode: str = "errorifexists") -> str:
    """Word counts in ``n_shards`` text files by Java hash, each sorted by word bytes.

    The file of shard i is ``part-0000i-*``; an empty shard may have no file.
    """
    write_key_value_text(shard_sorted(word_count(lines), n_shards), output_path, "word", "cnt", mode)
    return output_path


def read_shard_files(spark: SparkSession, path: str) -> DataFrame:
    """Rows of shard files with their shard (from the part number) and line position."""
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("_f"), "value", F.monotonically_increasing_id().alias("_i"))
    idx = F.length("value") - F.locate("\t", F.reverse("value")) + 1
    rows = lines.select(
        F.substring("value", 1, idx - 1).alias("word"),
        F.substring("value", idx + 1, 1 << 30).cast("bigint").alias("cnt"),
        F.regexp_extract("_f", "part-([0-9]+)", 1).cast("int").alias("shard"), "_f", "_i")
    # Positions follow the read order within each file (one file per shard).
    w = Window.partitionBy("_f").orderBy("_i")
    return rows.select("word", "cnt", "shard", (F.row_number().over(w) - 1).cast("bigint").alias("pos"))


def word_count_sharded_job(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = table(spark, data_dir, "text_lines")
    out = fresh_dir(spark, "word-count-sharded")
    run_sharded_word_count(lines, out)
    return read_shard_files(spark, out)


def null_output_totals(lines: DataFrame) -> dict:
    """Run the whole word count, write nothing, return distinct and total words."""
    counts = word_count(lines)
    return discard(counts, [F.count(F.lit(1)).alias("distinct_words"),
                            F.sum("cnt").cast("bigint").alias("words")])


def word_count_null_output_job(spark: SparkSession, data_dir: str) -> DataFrame:
    totals = null_output_totals(table(spark, data_dir, "text_lines"))
    return spark.createDataFrame([(int(totals["distinct_words"]), int(totals["words"] or 0))],
                                 "distinct_words bigint, words bigint")


def key_totals_text(spark: SparkSession, records: DataFrame, output_path: str,
                    mode: str = "errorifexists") -> str:
    totals = records.groupBy("key").agg(F.sum(F.col("value").cast("bigint")).alias("total"))
    write_key_value_text(totals, output_path, "key", "total", mode)
    return output_path


def write_key_value_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key totals written as ``key<TAB>total`` lines, returned as the written lines."""
    records = table(spark, data_dir, "kv_records")
    out = fresh_dir(spark, "key-totals")
    key_totals_text(spark, records, out)
    return spark.read.text(out).select(F.col("value").alias("line"))


def template_pairs(lines: DataFrame) -> DataFrame:
    """The untouched template: a map and a reduce that both emit nothing."""
    pairs = "key string, value int"
    return map_reduce(lines.select("value"), Step(emit_nothing), pairs, Step(emit_nothing), pairs)


def template_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = fresh_dir(spark, "template")
    write_key_value_text(template_pairs(table(spark, data_dir, "tweet_lines")), out)
    kv = read_key_value_text(spark, out, "int")
    return kv


def merge_record_shards(spark: SparkSession, root: str, output_path: str | None = None,
                        mode: str = "errorifexists") -> DataFrame:
    """One total per key over record shard files below ``root`` (hidden paths skipped).

    Reads (Text, IntWritable) records with Hadoop's recursive input, which
    skips names starting with '_' or '.', and writes ``key<TAB>total`` lines
    when ``output_path`` is given.
    """
    records = read_sequence_file(spark, root, recursive=True)
    totals = records.groupBy("key").agg(F.sum(F.col("value").cast("bigint")).alias("total"),
                                        F.count(F.lit(1)).alias("n_records"))
    if output_path:
        write_key_value_text(totals, output_path, "key", "total", mode)
    return totals


def user_word_pairs(lines: DataFrame) -> DataFrame:
    """A user tokenizer as a map function: (line_id, word, 1) for each word, in order."""
    import re

    pattern = re.compile(ASCII_WORD)

    def tokenizer(rec: dict):
        for m in pattern.finditer(rec["value"] or ""):
            yield (rec["line_id"], m.group(0), 1)

    return flat_map(lines.select("line_id", "value"), tokenizer, "line_id bigint, word string, one int",
                    setup=lambda: None, cleanup=lambda state: ())


def user_map_function(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_word_pairs(table(spark, data_dir, "text_lines"))


def _sum_values(key, values):
    yield (key, int(sum(values)))


def _partial_sum(key, values):
    yield int(sum(values))


def user_sum(records: DataFrame, combine: bool = True) -> DataFrame:
    """A user reduce that sums each key's values, with an optional user pre-combine."""
    src = records.select("key", F.col("value").cast("bigint").alias("value"))
    return reduce_groups(src, "key", "value", _sum_values, "key string, total bigint",
                         combine=_partial_sum if combine else None)


def user_reduce_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_sum(table(spark, data_dir, "kv_records"))


def word_frequency_spectrum(lines: DataFrame, combine: bool = True) -> DataFrame:
    """How many words occur once, twice and so on, as a filled-in job template.

    The reduce emits nothing for a word: it notes the word's count in a tally that
    its setup began, and its cleanup emits the tally of the whole task.
    """
    import re
    from collections import Counter

    def pattern():
        return re.compile(ASCII_WORD)

    def words(record, pattern):
        for word in pattern.findall(record["value"] or ""):
            yield (word, 1)

    def note(word, ones, tally):
        tally[sum(ones)] += 1
        return ()

    tallies = map_reduce(lines.select("value"), Step(words, pattern), "word string, one bigint",
                         Step(note, Counter, lambda tally: tally.items()), "occurrences bigint, words bigint",
                         Step(_partial_sum) if combine else None)
    return tallies.groupBy("occurrences").agg(F.sum("words").alias("words"))


def word_frequency_spectrum_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return word_frequency_spectrum(table(spark, data_dir, "text_lines"))
