"""SequenceFile output of ``(Text, IntWritable)`` records.

Counts are checked on the JVM: a value outside the signed 32-bit range fails the
job with an error instead of being wrapped.  A job that replaces an output writes
the new one beside it first, so a failure leaves the old one as it was.
Empty input writes valid, empty record files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.sequence import INT, TEXT
from .guard import beside, prepare_output, put_in_place

_INT_MAX = 2147483647
_INT_MIN = -2147483648


def checked_int(value) -> F.Column:
    """``value`` as int, raising an error for anything outside 32 bits."""
    v = F.col(value) if isinstance(value, str) else value
    bad = (v > _INT_MAX) | (v < _INT_MIN)
    return F.when(bad, F.raise_error(F.concat(F.lit("count exceeds 32-bit range: "), v.cast("string")))) \
            .otherwise(v).cast("int")


def write_sequence_file(df: DataFrame, path: str, key: str = "key", value: str = "value",
                        mode: str = "errorifexists") -> None:
    """Write ``(key, value)`` rows as SequenceFiles naming Text and IntWritable.

    In mode ``overwrite`` an earlier output is kept beside the new one, under a name
    that starts with ``_replaced-``.
    """
    mode = prepare_output(df, path, mode)
    rows = df.select(F.col(key).cast("string").alias("k"), checked_int(value).alias("v"))
    target = beside(path, "writing") if mode == "overwrite" else path
    pairs = rows.rdd.map(lambda r: (r[0], r[1]))
    pairs.saveAsNewAPIHadoopFile(target, "org.apache.hadoop.mapreduce.lib.output.SequenceFileOutputFormat",
                                 keyClass=TEXT, valueClass=INT)
    if mode == "overwrite":
        put_in_place(df.sparkSession, target, path)
