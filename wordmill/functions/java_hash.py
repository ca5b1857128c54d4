"""Java's ``String.hashCode`` as a Spark column, and the shard it picks.

Java hashes the UTF-16 code units of a string: ``h = 31 * h + unit`` with
signed 32-bit wrap-around, starting at 0.  The expression encodes the string
as UTF-16BE, reads each 16-bit unit from the hex form and folds in 64-bit
arithmetic modulo 2^32, so characters outside the Basic Multilingual Plane
contribute both surrogate units exactly as Java does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = 4294967296
_TWO_31 = 2147483648


def java_string_hash(key) -> Column:
    """Signed 32-bit Java ``String.hashCode`` of ``key`` (an int column)."""
    k = F.col(key) if isinstance(key, str) else key
    hx = F.hex(F.encode(k, "UTF-16BE"))
    n_units = F.length(hx) / 4
    unsigned = F.aggregate(
        F.sequence(F.lit(0), (n_units - 1).cast("int")),
        F.lit(0).cast("bigint"),
        lambda h, i: F.pmod(h * 31 + F.conv(F.substring(hx, i * 4 + 1, 4), 16, 10).cast("bigint"), F.lit(_TWO_32)),
    )
    unsigned = F.when(F.length(k) == 0, F.lit(0).cast("bigint")).otherwise(unsigned)
    signed = F.when(unsigned >= _TWO_31, unsigned - _TWO_32).otherwise(unsigned)
    return signed.cast("int")


def java_hash_shard(key, n_shards) -> Column:
    """Shard of ``key`` among ``n_shards``: the Java hash modulo n, never negative."""
    n = n_shards if isinstance(n_shards, Column) else F.lit(n_shards)
    return F.pmod(java_string_hash(key), n).cast("int")
