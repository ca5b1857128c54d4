"""Output layout: which shard holds a key, and key order within a shard.

A shard is one output partition, written as one part file.  Placement is by
an explicit shard number (the Java hash rule by default), so each key lands in
exactly one shard; ``repartitionById`` places partition ids exactly instead of
hashing them again.  Sorting within shards orders each file by key bytes; a
single shard gives a total order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.java_hash import java_hash_shard


def shard_by_key(df: DataFrame, key: str, n: int, shard: Column | None = None) -> DataFrame:
    """``df`` in ``n`` partitions, row i in partition ``shard`` (Java hash of ``key`` by default)."""
    rule = shard if shard is not None else java_hash_shard(key, n)
    return df.repartitionById(n, F.pmod(rule, F.lit(n)))


def sort_within_shards(df: DataFrame, key: str) -> DataFrame:
    """Order each partition by the UTF-8 bytes of ``key`` ('Apple' < 'Zebra' < 'apple')."""
    return df.sortWithinPartitions(F.col(key).cast("binary"))
