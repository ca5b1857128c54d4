"""Unordered pairs of the distinct items of one row, spread over tasks.

A row with n distinct items has n(n-1)/2 pairs.  The items are first exploded
with their position, which is a narrow step; each (row, item) then emits its
pairs with the items after it.  The exploded rows are dealt over all tasks
before the second explode, so one very long row is paired by many tasks
instead of one.  Pair counts are then partially aggregated map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def item_pairs(df: DataFrame, items: str, keep=(), first: str = "a", second: str = "b",
               spread: int | None = None) -> DataFrame:
    """Rows ``(*keep, first, second)`` for every pair of distinct items, first < second."""
    srt = F.array_sort(F.array_distinct(F.col(items)))
    base = df.select(*keep, srt.alias("_items")).where(F.size("_items") >= 2)
    one = base.select(*keep, "_items", F.posexplode("_items").alias("_pos", first))
    one = one.where(F.col("_pos") < F.size("_items") - 1)
    if spread:
        one = one.repartition(spread)
    rest = F.slice(F.col("_items"), F.col("_pos") + 2, F.size("_items"))
    return one.select(*keep, first, F.explode(rest).alias(second))
