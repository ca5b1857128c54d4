"""Intermediate tables in the shared work folder, and bounded row numbering."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import fresh_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    The copy cuts the lineage, is computed once however often it is read, and
    outlives the executors that wrote it.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def number_within(df: DataFrame, groups: list[str], order: list[str], name: str, share: int = 20_000) -> DataFrame:
    """Add ``name``: gapless numbers from 0 within each group, in no fixed order.

    A group may hold any share of the rows, so it is cut into hash buckets of
    about ``share`` rows; rows are numbered within a bucket and moved up by the
    sizes of the buckets before it.  ``order`` must tell rows of a group apart,
    except for rows that are equal in every column.
    """
    buckets = max(1, df.count() // share)
    df = df.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)).cast("int"))
    sizes = df.groupBy(*groups, "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    by_bucket = ", ".join(f"`{c}`" for c in groups)
    sizes = sizes.withColumn("_before", F.expr(
        f"sum(_size) over (partition by {by_bucket} order by _bucket) - _size")).drop("_size")
    rows = ", ".join(f"`{c}`" for c in order)
    df = df.withColumn("_row", F.expr(f"row_number() over (partition by {by_bucket}, _bucket order by {rows})"))
    on = [df[c].eqNullSafe(sizes[c]) for c in [*groups, "_bucket"]]
    return df.join(sizes, on).select(*[df[c] for c in df.columns if c not in ("_bucket", "_row")],
                                     (F.col("_before") + F.col("_row") - 1).cast("long").alias(name))
