"""Exact medians of whole numbers per group, for groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_medians(df: DataFrame, by: str, value: str, step: int = 1 << 16) -> DataFrame:
    """``by, n, median``: the middle value of each group, or the mean of the two middle ones.

    A group's values are counted in ranges of ``step`` first.  The counts tell in
    which range a middle value lies, and only there are single values counted.  No
    task therefore orders more than ``step`` values or the ranges of one group, even
    where one group holds most rows.  Null values do not count.
    """
    # A null key within a struct equals itself, so it is a group in the join, too.
    rows = df.where(F.col(value).isNotNull()).select(F.struct(by).alias("_by"), F.col(value).cast("long").alias("_value"))
    span = F.floor(F.col("_value") / step).alias("_span")
    before = Window.partitionBy("_by").orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    spans = rows.groupBy("_by", span).agg(F.count(F.lit(1)).alias("_rows"))
    spans = spans.select("_by", "_span", "_rows", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"),
                         F.sum("_rows").over(Window.partitionBy("_by")).alias("n"))
    # The middle places, counted from 0: one for an odd number of values, else two.
    middles = F.array_distinct(F.array(F.floor((F.col("n") - 1) / 2), F.floor(F.col("n") / 2)))
    wanted = spans.select("_by", "_span", "_before", "n", F.explode(middles).alias("_place")).where(
        "_place >= _before and _place < _before + _rows").groupBy("_by", "_span", "_before", "n").agg(
        F.collect_list("_place").alias("_places"))  # two at most
    values = rows.select("_by", "_value", span).join(wanted, ["_by", "_span"]).groupBy(
        "_by", "_span", "_before", "n", "_places", "_value").agg(F.count(F.lit(1)).alias("_rows"))
    upto = F.col("_before") + F.sum("_rows").over(Window.partitionBy("_by", "_span").orderBy("_value"))
    hits = F.size(F.filter("_places", lambda p: (p < F.col("_upto")) & (p >= F.col("_upto") - F.col("_rows"))))
    found = values.withColumn("_upto", upto).withColumn("_hits", hits).where("_hits > 0")
    return found.groupBy(F.col(f"_by.{by}").alias(by)).agg(
        F.max("n").alias("n"), (F.sum(F.col("_value") * F.col("_hits")) / F.sum("_hits")).alias("median"))
