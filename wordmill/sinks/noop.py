"""The discarding sink: run a job to completion and keep only its totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation


def discard(df: DataFrame, metrics=()) -> dict:
    """Compute every row of ``df``, write nothing, and return observed ``metrics``.

    ``metrics`` are aggregate columns evaluated over all rows while the job
    runs (for example ``F.count(F.lit(1))``); the result maps their names to
    values.
    """
    if metrics:
        obs = Observation("discard")
        df = df.observe(obs, *metrics)
    df.write.format("noop").mode("overwrite").save()
    return obs.get if metrics else {}
