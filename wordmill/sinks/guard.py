"""Save modes and the input-overwrite guard shared by the sinks.

``mode`` is ``"errorifexists"`` (the default: refuse an existing output) or
``"overwrite"`` (replace it).  Overwriting a folder that holds the job's own
input would delete the input before it is read, so it is always refused.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ..sources.paths import absolute, path_part

MODES = ("errorifexists", "error", "overwrite")


class OutputExistsError(FileExistsError):
    """The output path exists and replacing it was not asked for."""


class OverwritesInputError(ValueError):
    """The output path holds (or lies inside a folder of) the job's input."""


def check_mode(mode: str) -> str:
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, not {mode!r}")
    return "errorifexists" if mode == "error" else mode


def refuse_input_overwrite(df: DataFrame, path: str) -> None:
    """Raise when ``path`` contains any input file of ``df`` or equals its folder."""
    out = path_part(absolute(path))
    for f in df.inputFiles():
        p = path_part(f)
        if p == out or p.startswith(out + "/"):
            raise OverwritesInputError(f"refusing to write {path}: it holds the input file {f}")


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path as its object."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = file_system(spark, path)
    return bool(fs.exists(jpath))


def read_bytes(spark: SparkSession, pattern: str, start: int, length: int) -> bytes:
    """``length`` bytes from ``start`` of the one file that ``pattern`` names."""
    fs, jpath = file_system(spark, pattern)
    (found,) = fs.globStatus(jpath)
    stream = fs.open(found.getPath())
    try:
        stream.seek(start)
        return bytes(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toByteArray(stream, length))
    finally:
        stream.close()


def beside(path: str, name: str) -> str:
    """A new path next to ``path`` that tree readers skip."""
    parent, _, last = path.rstrip("/").rpartition("/")
    return f"{parent}/_{name}-{uuid.uuid4().hex[:12]}-{last}" if parent or path.startswith("/") else f"_{name}-{uuid.uuid4().hex[:12]}-{last}"


def put_in_place(spark: SparkSession, written: str, path: str) -> str | None:
    """Give a complete output its final path.

    An output that is there already is moved aside, never deleted, and its new
    path is returned.
    """
    fs, target = file_system(spark, path)
    new_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    aside = None
    if fs.exists(target):
        aside = beside(path, "replaced")
        if not fs.rename(target, new_path(aside)):
            raise OSError(f"could not move {path} to {aside}")
    if not fs.rename(new_path(written), target):
        raise OSError(f"could not move {written} to {path}")
    return aside


def prepare_output(df: DataFrame, path: str, mode: str) -> str:
    """Validate ``mode`` and the input guard before any work starts."""
    mode = check_mode(mode)
    refuse_input_overwrite(df, path)
    if mode == "errorifexists" and path_exists(df.sparkSession, path):
        raise OutputExistsError(f"output {path} already exists")
    return mode
