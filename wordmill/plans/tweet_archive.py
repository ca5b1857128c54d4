"""Many small stream files packed into few large ones, with an index of every line's place."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.tweets import strict_tweets
from ..operators.running import running_sums
from ..session import fresh_dir
from ..sinks.guard import read_bytes
from ..sources.tables import table

FILE_BYTES = 1 << 20


def write_archive(lines: DataFrame, root: str, file_bytes: int = FILE_BYTES) -> None:
    """Write all lines in order of ``line_id`` to files of about ``file_bytes``, and their index.

    ``files`` holds plain text, one folder for each file number; a line that starts at
    byte b of all text lies whole in file b div ``file_bytes``.  ``index`` has one row
    for each line, sorted by tweet id, so that a look-up reads few of its blocks.
    """
    n_bytes = F.octet_length("value").cast("bigint")
    rows = lines.select("line_id", F.get(strict_tweets("value"), 0)["id"].alias("tweet_id"), n_bytes.alias("n_bytes"))
    places = running_sums(rows, ["line_id"], {"at": F.col("n_bytes") + 1}).withColumn("file_no", F.floor(F.col("at") / F.lit(file_bytes)))
    # The lines of one file, which are bounded by its size.
    start = F.col("at") - F.min("at").over(Window.partitionBy("file_no"))
    index = places.select("line_id", "tweet_id", "file_no", start.alias("start_byte"), "n_bytes")
    index.repartitionByRange("tweet_id", "line_id").sortWithinPartitions("tweet_id", "line_id").write.parquet(f"{root}/index")
    placed = lines.select("line_id", "value").join(read_index(lines.sparkSession, root).select("line_id", "file_no", "start_byte"), "line_id")
    packed = placed.repartition("file_no").sortWithinPartitions("file_no", "start_byte").select("value", "file_no")
    packed.write.partitionBy("file_no").option("compression", "none").option("maxRecordsPerFile", 0).text(f"{root}/files")


def read_index(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema("line_id bigint, tweet_id bigint, file_no bigint, start_byte bigint, n_bytes bigint").parquet(f"{root}/index")


def read_tweet(spark: SparkSession, root: str, tweet_id: int) -> list[str]:
    """The archived lines of one tweet, its repeated copies included, without reading the other lines."""
    places = read_index(spark, root).where(F.col("tweet_id") == tweet_id).orderBy("line_id").collect()
    return [read_bytes(spark, f"{root}/files/file_no={p.file_no}/part-*", p.start_byte, p.n_bytes).decode() for p in places]


def tweet_archive_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the collected lines and return the index."""
    root = fresh_dir(spark, "tweet-archive")
    write_archive(table(spark, data_dir, "tweet_lines"), root)
    return read_index(spark, root)
