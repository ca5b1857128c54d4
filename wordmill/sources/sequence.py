"""Binary key/value record files (Hadoop SequenceFiles).

Spark's own input format reads them, but a task then handles one file at a time
if the records are to tell their file.  Short plain files are therefore taken as
whole values, many to a task, where the file names are needed.
"""

from __future__ import annotations

import struct

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.graph import cut_lineage
from ..operators.side import bounded_broadcast
from .paths import hidden_below_root

TEXT = "org.apache.hadoop.io.Text"
INT = "org.apache.hadoop.io.IntWritable"
LONG = "org.apache.hadoop.io.LongWritable"

_INPUT = "org.apache.hadoop.mapreduce.lib.input."
_RECURSIVE = {"mapreduce.input.fileinputformat.input.dir.recursive": "true"}
_LISTING = {"mapreduce.input.fileinputformat.list-status.num-threads": "16"}
_MOST_PER_TASK = "mapreduce.input.fileinputformat.split.maxsize"

#: How a plain file of text keys and 32-bit values starts: format, classes, no compression, no metadata.
_PLAIN = b"SEQ\x06" + b"".join(bytes([len(c)]) + c.encode() for c in (TEXT, INT)) + bytes(6)
_SYNC_BYTES = 16
#: Longer files are read in splits.
_LONGEST_WHOLE = 8 << 20


def read_sequence_file(spark: SparkSession, path: str, key_class: str = TEXT, value_class: str = INT,
                       schema: str = "key string, value int", recursive: bool = False) -> DataFrame:
    """Records of SequenceFiles at ``path`` as rows of ``schema``.

    With ``recursive`` the Hadoop input lists nested folders; it skips every
    file or folder whose name starts with ``_`` or ``.`` at any level.  A task
    reads many small files.
    """
    sc = spark.sparkContext
    conf = _LISTING | (_RECURSIVE if recursive else {})
    conf[_MOST_PER_TASK] = sc._jsc.hadoopConfiguration().get(_MOST_PER_TASK) or str(32 << 20)
    rdd = sc.newAPIHadoopFile(path, _INPUT + "CombineSequenceFileInputFormat", key_class, value_class, conf=conf)
    records = spark.createDataFrame(rdd, schema)
    # A DataFrame built from an RDD reports no input files, which would hide
    # them from the sinks' guard against overwriting a job's own input.  A
    # scan of the same files that never yields a row (no file has a negative
    # length) keeps them visible to inputFiles() without reading their bytes.
    listing = spark.read.format("binaryFile")
    if recursive:
        listing = listing.option("recursiveFileLookup", "true")
    marker = listing.load(path).where(F.col("length") < 0)
    marker = marker.select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in records.schema.fields])
    return records.unionByName(marker)


def _whole_files(batches):
    """Numbered records of plain files, given as ``path, content``."""
    number = struct.Struct(">i").unpack_from
    for batch in batches:
        for path, content in zip(batch.column(0), batch.column(1)):
            data, at = content.as_py(), len(_PLAIN) + _SYNC_BYTES
            keys, values = [], []
            while at < len(data):
                size, = number(data, at)
                if size == -1:  # a mark at which a reader may start
                    at += 4 + _SYNC_BYTES
                    continue
                end = at + 8 + number(data, at + 4)[0]
                # The key starts with its length, in one byte or in more of which the first tells how many.
                width = data[at + 8]
                keys.append(data[at + 8 + (1 if width < 128 else 145 - width):end].decode("utf-8", "replace"))
                values.append(number(data, end)[0])
                at += 8 + size
            yield pa.RecordBatch.from_arrays([
                pa.array([path.as_py()] * len(keys), pa.string()), pa.array(range(len(keys)), pa.int64()),
                pa.array(keys, pa.string()), pa.array(values, pa.int32())], ["source_path", "record_no", "key", "value"])


def _files_in_splits(spark: SparkSession, root: str, paths: list[str]) -> DataFrame:
    """Numbered records of the files ``paths`` below ``root``, each task reading one split.

    Where a file is long enough to be split, a first pass counts the records of
    earlier splits.
    """
    # Hadoop takes a list with commas between, in which these characters would be patterns.
    source = root if any(set(p) & set(",*?[]{}\\") for p in paths) else ",".join(paths)
    rdd = spark.sparkContext.newAPIHadoopFile(source, _INPUT + "SequenceFileInputFormat", TEXT, INT, conf=_LISTING | _RECURSIVE)
    # The lower 33 bits of this id number the rows of a task.
    row = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    records = spark.createDataFrame(rdd, "key string, value int").select(
        F.input_file_name().alias("source_path"), F.input_file_block_start().alias("split"), row.alias("row"), "key", "value")
    wanted = spark.createDataFrame([(p,) for p in paths], "source_path string")
    records = records.join(bounded_broadcast(wanted), "source_path", "left_semi")
    sizes = cut_lineage(records.groupBy("source_path", "split").agg(F.count(F.lit(1)).alias("n")))
    earlier = Window.partitionBy("source_path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("source_path", "split", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    return records.join(bounded_broadcast(starts), ["source_path", "split"]).select(
        "source_path", (F.col("start") + F.col("row")).alias("record_no"), "key", "value")


def read_sequence_records(spark: SparkSession, root: str) -> DataFrame:
    """``source_path, record_no, key, value`` of every record file below ``root``.

    Files with a path segment below ``root`` starting with ``_`` or ``.`` are
    skipped.  A task reads many short plain files; long or compressed ones are
    read in splits.
    """
    most = min(_LONGEST_WHOLE, int(spark.sparkContext._jsc.hadoopConfiguration().get(_MOST_PER_TASK) or _LONGEST_WHOLE))
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    files = files.where(~hidden_below_root(F.col("_metadata.file_path"), root))
    short = files.where(F.col("length") <= most)
    plain = F.substring("content", 1, len(_PLAIN)) == F.lit(_PLAIN)
    others = files.where(F.col("length") > most).select("path").unionByName(short.where(~plain).select("path"))
    paths = [r.path for r in others.collect()]
    records = short.where(plain).select("path", "content").mapInArrow(
        _whole_files, "source_path string, record_no long, key string, value int")
    return records.unionByName(_files_in_splits(spark, root, paths)) if paths else records
