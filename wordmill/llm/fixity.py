"""Corrupted records of an archive replica, found by comparing hash trees.

Each archive file gets a Merkle tree over byte offsets: a leaf hashes the
records that start in one range of 64 KB, and every node above hashes sixteen
neighbouring ranges, up to one root a file.  Two replicas compare their roots
first and then only the children of nodes that differ, so intact files cost
one comparison and a damaged one a path to each damaged range.  Ranges are
fixed parts of the offset scale, so a lost record changes its own range only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .stored import stored

#: Bits of the offsets in a leaf's range, bits that each level above adds, and levels up to the root.
LEAF_BITS, STEP_BITS, LEVELS = 16, 4, 6


def record_hashes(records: DataFrame) -> DataFrame:
    """``file, offset, hash`` from ``file, offset, record``: one row for each offset.

    A null record hashes like an empty one.  Repeated rows, and different
    records at one offset, are folded into one hash that tells them apart from
    a single record.
    """
    one = records.select("file", "offset", F.sha2(F.coalesce(F.col("record"), F.lit("")).cast("binary"), 256).alias("h"))
    return one.groupBy("file", "offset").agg(
        F.count(F.lit(1)).alias("n"), F.min("h").alias("low"), F.max("h").alias("high"), F.expr("bit_xor(xxhash64(h))").alias("x")) \
        .select("file", "offset", F.when(F.col("n") == 1, F.col("low")).otherwise(
            F.sha2(F.concat_ws(":", "n", "low", "high", "x").cast("binary"), 256)).alias("hash"))


def _parents(nodes: DataFrame, bits: int) -> DataFrame:
    """Hashes of ranges over ``file, place, hash``; a range has at most 2^bits places."""
    child = F.concat_ws(":", "place", "hash")
    return nodes.groupBy("file", F.shiftright("place", bits).alias("range")).agg(
        F.sha2(F.array_join(F.array_sort(F.collect_list(child)), ",").cast("binary"), 256).alias("hash")) \
        .withColumnRenamed("range", "place")


def hash_tree(hashes: DataFrame) -> list[DataFrame]:
    """The levels of every file's tree, leaves first, as ``file, place, hash``."""
    levels = [stored(_parents(hashes.withColumnRenamed("offset", "place"), LEAF_BITS), "fixity-leaves")]
    for level in range(1, LEVELS + 1):
        # The last level takes all that is left, so it has one root a file.
        levels.append(stored(_parents(levels[-1], STEP_BITS if level < LEVELS else 63), "fixity-level"))
    return levels


def _differing(a: DataFrame, b: DataFrame) -> DataFrame:
    """``file, place`` where the hashes differ or one side has none."""
    other = b.select("file", "place", F.col("hash").alias("other"))
    return a.join(other, ["file", "place"], "full").where(~F.col("hash").eqNullSafe(F.col("other"))).select("file", "place")


def compare_replicas(original: DataFrame, replica: DataFrame) -> DataFrame:
    """``file, offset, status`` of every record that the replica has ``changed``, ``missing`` or ``extra``.

    Both tables have ``file, offset, record``; rows without a file or offset
    cannot be placed and are ignored, as are other columns.
    """
    sides = [stored(record_hashes(r.where("file is not null and offset is not null")), "fixity-records")
             for r in (original, replica)]
    trees = [hash_tree(s) for s in sides]
    suspects = _differing(trees[0][-1], trees[1][-1])
    for level in range(LEVELS - 1, -1, -1):
        bits = STEP_BITS if level < LEVELS - 1 else 63
        above = stored(suspects.withColumnRenamed("place", "above"), "fixity-suspects")
        under = [t[level].withColumn("above", F.shiftright("place", bits)).join(above, ["file", "above"], "left_semi")
                 for t in trees]
        suspects = _differing(*under)
    ranges = stored(suspects.withColumnRenamed("place", "above"), "fixity-suspects")
    a, b = (s.withColumn("above", F.shiftright("offset", LEAF_BITS)).join(ranges, ["file", "above"], "left_semi") for s in sides)
    both = a.select("file", "offset", "hash").join(b.select("file", "offset", F.col("hash").alias("other")), ["file", "offset"], "full")
    return both.where(~F.col("hash").eqNullSafe(F.col("other"))).select(
        "file", "offset", F.when(F.col("hash").isNull(), "extra").when(F.col("other").isNull(), "missing")
        .otherwise("changed").alias("status"))
