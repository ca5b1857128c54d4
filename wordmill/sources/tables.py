"""Loading the named Parquet tables a job reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``{data_dir}/{name}.parquet`` as it is stored."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
