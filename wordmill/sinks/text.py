"""Key/value text output: ``key<TAB>value`` lines, uncompressed UTF-8.

No header, quoting or trimming: keys with quotes or outer spaces are written
unchanged and the empty key gives a line that starts with the tab.  A job's
output is complete when Spark's commit writes its ``_SUCCESS`` marker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .guard import prepare_output


def key_value_lines(df: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """Rows of one column ``value``: key, a tab, value in decimal."""
    line = F.concat(F.coalesce(F.col(key).cast("string"), F.lit("")), F.lit("\t"),
                    F.coalesce(F.col(value).cast("string"), F.lit("")))
    return df.select(line.alias("value"))


def write_key_value_text(df: DataFrame, path: str, key: str = "key", value: str = "value",
                         mode: str = "errorifexists") -> None:
    """Write ``key<TAB>value`` lines to the folder ``path``, one part file per partition."""
    mode = prepare_output(df, path, mode)
    key_value_lines(df, key, value).write.mode(mode).option("compression", "none").text(path)


def read_key_value_text(spark, path: str, value_type: str = "bigint") -> DataFrame:
    """Read ``key<TAB>value`` lines back as ``key string, value``, splitting at the last tab."""
    lines = spark.read.text(path)
    idx = F.length("value") - F.locate("\t", F.reverse("value")) + 1
    return lines.select(F.substring("value", 1, idx - 1).alias("key"),
                        F.substring("value", idx + 1, 1 << 30).cast(value_type).alias("value"))
