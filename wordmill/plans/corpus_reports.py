"""Reports over a plain-text corpus held as one row per line (``text_lines``).

Words are maximal runs of three or more ASCII letters unless a report says
otherwise; every line counts, repeated lines and files included.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.words import ASCII_WORD, UNICODE_WORD, tokenize, words
from ..operators.aggregate import word_count
from ..operators.custom import flat_map
from ..operators.graph import cut_lineage
from ..operators.search import index_texts, query_words, search
from ..operators.side import MAX_BROADCAST_ROWS, bounded_broadcast
from ..session import fresh_dir
from ..sources.tables import table

#: Logical root of corpus files; the first folder below it names the collection.
CORPUS_ROOT = "/data/corpus"


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "text_lines")


def tokenize_text_lines(lines: DataFrame) -> DataFrame:
    """line_id, pos, word: each word of each line with its 0-based position."""
    t = tokenize(lines, "value", keep=["line_id"], with_pos=True)
    return t.select("line_id", F.col("pos").cast("int"), "word")


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return tokenize_text_lines(_lines(spark, data_dir))


def length_histogram(lines: DataFrame) -> DataFrame:
    counts = word_count(lines)
    return counts.groupBy(F.length("word").cast("int").alias("length")).agg(
        F.sum("cnt").cast("bigint").alias("occurrences"), F.count(F.lit(1)).alias("distinct_words"))


def word_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return length_histogram(_lines(spark, data_dir))


_BLANK = "^(?U)\\s*$"


def file_profile(lines: DataFrame) -> DataFrame:
    return lines.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("value").rlike(_BLANK), 1)).alias("blank_lines"),
        F.sum(F.octet_length("value") + 1).cast("bigint").alias("bytes"),
        F.max(F.char_length("value")).cast("int").alias("max_chars"),
        F.sum(F.size(words("value"))).cast("bigint").alias("words"))


def file_line_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return file_profile(_lines(spark, data_dir))


def _strip(c) -> F.Column:
    """Remove outer white space, Unicode spaces included."""
    return F.regexp_replace(F.col(c) if isinstance(c, str) else c, "^(?U)\\s+|(?U)\\s+$", "")


def recurring_lines(lines: DataFrame) -> DataFrame:
    t = lines.select("file_path", _strip("value").alias("line")).where(F.col("line") != "")
    per = t.groupBy("line").agg(F.count(F.lit(1)).alias("occurrences"), F.countDistinct("file_path").alias("files"))
    return per.where(F.col("occurrences") >= 2)


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return recurring_lines(_lines(spark, data_dir))


def collection_of(path_col, root: str = CORPUS_ROOT) -> F.Column:
    """The first folder below ``root`` of a corpus path."""
    prefix = root.rstrip("/") + "/"
    rest = F.when(F.col(path_col).startswith(prefix), F.substring(path_col, len(prefix) + 1, 1 << 30))
    return F.split(rest, "/", 2)[0]


def counts_by_collection(lines: DataFrame, root: str = CORPUS_ROOT) -> DataFrame:
    c = lines.select(collection_of("file_path", root).alias("collection"), "value")
    return word_count(c, by=["collection"])


def collection_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts_by_collection(_lines(spark, data_dir))


def lang_of(path_col) -> F.Column:
    """The xx of a ``lang=xx`` folder in the path, null when there is none."""
    m = F.regexp_extract(F.col(path_col), "(^|/)lang=([^/]*)/", 2)
    has = F.col(path_col).rlike("(^|/)lang=[^/]*/")
    return F.when(has, m)


def counts_by_lang_folder(lines: DataFrame) -> DataFrame:
    c = lines.select(lang_of("file_path").alias("lang"), "value")
    return word_count(c, by=["lang"])


def word_count_by_lang_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts_by_lang_folder(_lines(spark, data_dir))


def word_document_frequency(lines: DataFrame) -> DataFrame:
    """word (lower-cased), files and lines containing it, occurrences.

    Each line's words are sorted where the line is read, so a word's first
    occurrence in it shows there and only counts per word and file are shuffled.
    """
    found = lines.select("file_path", F.array_sort(words("value", lower=True)).alias("word"))
    before = F.concat(F.array(F.lit(None).cast("string")), "word")
    pairs = found.select("file_path", F.inline(F.arrays_zip("word", before.alias("before")))).where("word is not null")
    per_file = pairs.groupBy("word", "file_path").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(~F.col("word").eqNullSafe(F.col("before"))).alias("lines"))
    return per_file.groupBy("word").agg(
        F.count(F.lit(1)).alias("files"), F.sum("lines").alias("lines"), F.sum("n").alias("cnt"))


def document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return word_document_frequency(_lines(spark, data_dir))


def count_unicode_words(lines: DataFrame) -> DataFrame:
    return word_count(lines, pattern=UNICODE_WORD)


def unicode_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_unicode_words(_lines(spark, data_dir))


def estimate_from_sample(lines: DataFrame, fraction: float = 0.01, seed: int | None = None) -> DataFrame:
    """word, est: counts over a Bernoulli sample of lines scaled back up."""
    sample = lines.sample(withReplacement=False, fraction=fraction, seed=seed)
    c = word_count(sample)
    return c.select("word", F.round(F.col("cnt") / fraction).cast("bigint").alias("est"))


def sampled_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimate_from_sample(_lines(spark, data_dir))


def lookup_lists(lines: DataFrame, side_words: DataFrame) -> DataFrame:
    """word, cnt, lists: each word with the sorted names of the side lists holding it exactly."""
    counts = word_count(lines)
    entries = side_words.select("word", "list_name").distinct()
    memberships = entries.groupBy("word").agg(F.array_sort(F.collect_set("list_name")).alias("lists"))
    out = counts.join(bounded_broadcast(memberships), "word", "left")
    return out.select("word", "cnt", F.coalesce("lists", F.array().cast("array<string>")).alias("lists"))


def side_list_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookup_lists(_lines(spark, data_dir), table(spark, data_dir, "side_words"))


def corpus_word_counts(lines: DataFrame) -> DataFrame:
    """word, cnt over every line: the flagship word count, case kept."""
    return word_count(lines)


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus_word_counts(_lines(spark, data_dir))


def document_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """word, cnt over the text of every row of the ``documents`` prose table."""
    docs = table(spark, data_dir, "documents").select(F.col("text").alias("value"))
    return word_count(docs)


def document_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best documents for the text of each benchmark item."""
    queries = table(spark, data_dir, "benchmark").select(F.col("item_id").alias("query_id"), "text")
    index = index_texts(table(spark, data_dir, "documents"), query_words(queries))
    return search(index, queries).withColumnRenamed("query_id", "item_id")


def write_vocabulary(lines: DataFrame, output_path: str) -> None:
    """Write all words from the most frequent to the rarest, with rank and coverage.

    ``coverage`` is the share of all word occurrences that the words up to this one
    make up.  Words are dealt into ranges and sorted there; each range then starts
    from the words and occurrences of those before it, so no task sees all words.
    """
    order = [F.desc("cnt"), F.col("word").cast("binary")]
    ranges = cut_lineage(word_count(lines).repartitionByRange(*order).withColumn("part", F.spark_partition_id()))
    sums = ranges.groupBy("part").agg(F.count(F.lit(1)).alias("words"), F.sum("cnt").alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each range
    sums = sums.select("part", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("words", "total")],
                       F.sum("total").over(Window.partitionBy()).alias("all"))
    within = Window.partitionBy("part").orderBy(*order)
    ranked = ranges.join(F.broadcast(sums), "part").select(
        (F.col("words_before") + F.row_number().over(within)).cast("bigint").alias("rank"), "word", "cnt",
        ((F.col("total_before") + F.sum("cnt").over(within)) / F.col("all")).alias("coverage"))
    ranked.orderBy("rank").write.parquet(output_path)


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """The written list of ranked words with the share of the text they cover."""
    out = fresh_dir(spark, "vocabulary")
    write_vocabulary(_lines(spark, data_dir), out)
    return spark.read.parquet(out)


def keyword_contexts(lines: DataFrame, keywords: DataFrame, width: int = 40) -> DataFrame:
    """line_id, position, keyword, before, after: every occurrence of a keyword with the text around it.

    ``position`` counts code points from 1.  Keywords (column ``word``) match whole
    words in any case; the list goes to every task and may hold up to
    MAX_BROADCAST_ROWS words.
    """
    listed = keywords.select(F.lower(F.trim("word")).alias("word")).where(F.trim("word").rlike(f"^{ASCII_WORD}$")).distinct()
    wanted = frozenset(r.word for r in listed.limit(MAX_BROADCAST_ROWS + 1).collect())
    if len(wanted) > MAX_BROADCAST_ROWS:
        raise ValueError(f"more than {MAX_BROADCAST_ROWS} keywords")

    def contexts(record, pattern):
        text = record["value"] or ""
        for m in pattern.finditer(text):
            if m[0].lower() in wanted:
                yield (record["line_id"], m.start() + 1, m[0], text[max(0, m.start() - width):m.start()], text[m.end():m.end() + width])

    return flat_map(lines.select("line_id", "value"), contexts,
                    "line_id bigint, position int, keyword string, before string, after string", setup=lambda: re.compile(ASCII_WORD))


def keyword_in_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every use of a word of the sentiment lists in the corpus."""
    lists = table(spark, data_dir, "side_words").where(F.col("list_name").isin("positive", "negative"))
    return keyword_contexts(_lines(spark, data_dir), lists)
