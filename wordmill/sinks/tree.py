"""Lines written back to a tree of files with given paths."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .guard import beside, file_system


def write_line_tree(lines: DataFrame, root: str, every_file: DataFrame) -> None:
    """Write each ``value`` as a line of the file ``file_path`` below ``root``, in order of ``line_offset``.

    Files with names in ``.gz`` are compressed, as readers expect by the name.  Files
    of ``every_file`` (column ``file_path``) without lines are written empty.  Each
    file is one task's work.  Spark names its own output files, so they are written
    beside ``root`` first and renamed when all are complete.
    """
    spark = lines.sparkSession
    fs, staged = file_system(spark, beside(root, "writing"))
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    zipped = F.col("file_path").endswith(".gz")
    # With a number given, tasks are not merged by size: a file costs time even if it is small.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    for compression, part in (("gzip", lines.where(zipped)), ("none", lines.where(~zipped))):
        ordered = part.repartition(tasks, "file_path").sortWithinPartitions("file_path", "line_offset").select("value", "file_path")
        ordered.write.partitionBy("file_path").option("compression", compression).option("maxRecordsPerFile", 0).text(f"{staged}/{compression}")

    def target(file_path: str):
        to = path(f"{root.rstrip('/')}/{file_path.lstrip('/')}")
        fs.mkdirs(to.getParent())
        return to

    def put_in_place(found) -> None:
        to = target(unquote(found.getPath().getParent().getName().removeprefix("file_path=")))
        if not fs.rename(found.getPath(), to):
            raise OSError(f"could not write {to}")

    with ThreadPoolExecutor(16) as pool:
        list(pool.map(put_in_place, fs.globStatus(path(f"{staged}/*/file_path=*/part-*"))))
    codecs = spark.sparkContext._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(spark.sparkContext._jsc.hadoopConfiguration())
    empty = every_file.select("file_path").distinct().join(lines.select("file_path").distinct(), "file_path", "left_anti")
    for row in empty.toLocalIterator():
        to = target(row.file_path)
        out, codec = fs.create(to, False), codecs.getCodec(to)
        (codec.createOutputStream(out) if codec else out).close()
    fs.delete(staged, True)
