"""Sums over all rows before each row, taken by many tasks at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .graph import cut_lineage


def running_sums(df: DataFrame, order: list[str], amounts: dict[str, Column]) -> DataFrame:
    """``df`` with one more column for each of ``amounts``: its sum over the rows before, 0 for the first.

    ``order`` names columns that no two rows share all values of.  Rows are dealt into
    ranges, and each range starts from the sums of those before it, so no task sees
    all rows.  Keep long texts out of ``df`` and join them afterwards, as its rows move twice.
    """
    dealt = df.repartitionByRange(*order).select("*", F.spark_partition_id().alias("_range"), *[a.alias(f"_{name}") for name, a in amounts.items()])
    ranges = cut_lineage(dealt)
    earlier_ranges = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # one row for each range
    sums = ranges.groupBy("_range").agg(*[F.sum(f"_{name}").alias(f"_{name}_here") for name in amounts])
    starts = sums.select("_range", *[F.coalesce(F.sum(f"_{name}_here").over(earlier_ranges), F.lit(0)).alias(f"_{name}_start") for name in amounts])
    earlier_rows = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return ranges.join(F.broadcast(starts), "_range").select(
        *df.columns, *[(F.col(f"_{name}_start") + F.coalesce(F.sum(f"_{name}").over(earlier_rows), F.lit(0))).cast("bigint").alias(name) for name in amounts])
