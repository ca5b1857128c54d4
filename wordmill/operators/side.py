"""Side data: small lists shipped to every task.

A side table is broadcast only after its size has been checked against a
bound; beyond the bound the same join runs as an ordinary shuffle join, so a
side list that grows never overwhelms executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest side table (rows) that is shipped whole to every task.
MAX_BROADCAST_ROWS = 2_000_000


def bounded_broadcast(side: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``side`` marked for broadcast when it holds at most ``max_rows`` rows."""
    n = side.limit(max_rows + 1).count()
    return F.broadcast(side) if n <= max_rows else side


def with_side_data(df: DataFrame, side: DataFrame, on, how: str = "left",
                   max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Join ``df`` to a small ``side`` table, broadcasting it when its size allows."""
    return df.join(bounded_broadcast(side, max_rows), on, how)
