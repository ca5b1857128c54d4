"""Shards of nearly equal bytes, equal texts kept together.

Documents are dealt to a fixed number of ordered units by a hash of their
text, so copies of one text always share a unit.  The units are cut into
contiguous shards whose largest is as small as it can be: a binary search over
the shard capacity, each step checked by filling shards greedily.  Only the
unit sizes reach the driver, and their number does not depend on the data.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .stored import number_within, stored

#: Ordered atomic units, well over a thousand for each shard of a usual plan.
UNITS = 1 << 17


def minimax_cuts(sizes, shards: int) -> list[int]:
    """Where each shard but the last ends, for the least possible largest shard.

    ``sizes`` are the unit sizes in order.  Shard ``k`` holds the units from
    cut ``k - 1`` up to but without cut ``k``.  Of all cuts that keep to the least
    capacity, each is the one that leaves its shard nearest to the average of
    what is still to be dealt.
    """
    ends = np.concatenate([[0], np.cumsum(np.asarray(sizes, np.int64))])

    def cuts(capacity: int) -> list[int]:
        found = [0]
        for _ in range(shards):
            found.append(int(np.searchsorted(ends, ends[found[-1]] + capacity, "right")) - 1)
        return found[1:]

    low = max([0, -(-int(ends[-1]) // shards), *np.diff(ends).tolist()])
    high = int(ends[-1])
    while low < high:
        middle = (low + high) // 2
        if cuts(middle)[-1] == len(sizes):
            high = middle
        else:
            low = middle + 1
    # Filling shards from the end shows how early each cut may be.
    earliest = [len(sizes)]
    for _ in range(shards - 1):
        earliest.append(int(np.searchsorted(ends, ends[earliest[-1]] - low, "left")))
    found, last = [], 0
    for left, first in zip(range(shards, 1, -1), earliest[:0:-1]):
        goal = ends[last] + (ends[-1] - ends[last]) / left
        latest = int(np.searchsorted(ends, ends[last] + low, "right")) - 1
        near = int(np.searchsorted(ends, goal))
        near -= near > 0 and goal - ends[near - 1] < ends[min(near, len(sizes))] - goal
        last = min(max(near, first, last), latest)
        found.append(last)
    return found


def shard_by_bytes(docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    ``size`` is the text's UTF-8 bytes plus one.  ``slot`` numbers the rows of a
    shard from 0 without gaps.  Null texts count as empty ones.  Repeated rows
    share a shard and get slots of their own; other columns are ignored.  A text
    copied so often that it outweighs a shard still stays in one.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(F.encode(text, "utf-8")).alias("text_crc32"),
        F.pmod(F.xxhash64(text), F.lit(UNITS)).cast("int").alias("_unit"))
    rows = stored(rows, "shard-rows")
    units = rows.groupBy("_unit").agg(F.sum("size").alias("size")).toPandas()
    sizes = np.zeros(UNITS, np.int64)
    sizes[units["_unit"].to_numpy(int)] = units["size"].to_numpy(np.int64)
    shard = F.lit(0)
    for cut in minimax_cuts(sizes, shards):
        shard = shard + (F.col("_unit") >= cut).cast("int")
    rows = rows.withColumn("shard", shard).drop("_unit")
    return number_within(rows, ["shard"], [id_col], "slot")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in 16 shards of nearly equal bytes.

    ``law`` names what the shards even out, and ``grown_shard`` is null because
    such shards are cut anew when their number changes.
    """
    placed = shard_by_bytes(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
