"""Top-k reports.

Per-group top-k uses a ranked window filtered to the first k rows; Spark adds
a partial group limit before the shuffle so at most k rows per group and task
are exchanged.  A global top-k uses ``orderBy().limit()``, which each task
answers with its own k best rows before a final merge of those rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group, order, k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order``, numbered 1..k in ``rank``."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)


def top_k(df: DataFrame, order, k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order``, numbered 1..k in ``rank``."""
    best = df.orderBy(*order).limit(k)
    # The window sees at most k rows, all of them already in one partition.
    w = Window.orderBy(*order)
    return best.withColumn(rank, F.row_number().over(w))
