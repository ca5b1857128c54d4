"""Fingerprints whose rate of equal samples is the texts' generalised Jaccard similarity.

Consistent weighted sampling: each sample draws, for every term from that
term's own hash, two gamma variables and a uniform one, turns them and the
term's weight into a race time, and keeps the term that finishes first.  Two
texts keep the same term at the same level with a probability equal to the sum
of the smaller weights over the sum of the larger ones.  A term weighs as much
as the characters it covers, so function words count for little.

Everything runs as DataFrame expressions.  Each race time and the winner's
32-bit mark share one long, so the race is a plain minimum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Samples of a fingerprint; the standard error of a likeness is at most 0.5 / sqrt(SAMPLES).
SAMPLES = 24
#: Samples drawn for one row of terms at a time, which keeps the compiled code short.
LANES = 4


def _race(term: str, log_weight: str, sample: str) -> str:
    """SQL of one sample's race time (31 bits) and mark (32 bits) for a term's hash and weight."""
    a, b = f"xxhash64({term}, {sample})", f"xxhash64({sample}, {term})"
    part = lambda h, i: f"((shiftrightunsigned({h}, {21 * i}) & 2097151) + 0.5D) / 2097152D"
    r = f"(-ln({part(a, 0)} * ({part(a, 1)})))"
    c = f"(-ln({part(b, 0)} * ({part(b, 1)})))"
    beta = part(a, 2)
    level = f"floor({log_weight} / {r} + {beta})"
    time = f"(ln({c}) - {r} * ({level} - {beta}) - {r})"
    mark = f"(xxhash64({term}, {level}) & 4294967295)"
    return f"shiftleft(cast(({time} + 128) * 8388608 as long), 32) | {mark}"


def fingerprints(texts: DataFrame, keys: list[str], text_col: str = "text") -> DataFrame:
    """``keys`` and ``fingerprint``, an array of SAMPLES longs, for every text.

    ``keys`` tell texts apart; rows with equal keys count as one text made of
    all their words, and other columns are ignored.  Words are separated by
    white space and compared without case.  Null, empty and blank texts share
    one fingerprint.  Texts already partitioned by some of the keys are not
    shuffled again.
    """
    word = F.explode(F.split(F.lower(F.coalesce(text_col, F.lit(""))), r"[\x20\x09-\x0D]+")).alias("_word")
    words = texts.select(*keys, word)
    terms = words.select(*keys, F.xxhash64("_word").alias("_term"), F.char_length("_word").alias("_length")) \
        .groupBy(*keys, "_term").agg(F.sum("_length").alias("_weight"))
    # The empty word only matters where there is no other.
    terms = terms.withColumn("_log", F.when(F.col("_weight") > 0, F.log("_weight")).otherwise(-60.0))
    lanes = terms.select(*keys, "_term", "_log", F.explode(F.sequence(F.lit(0), F.lit(SAMPLES // LANES - 1))).alias("_lane"))
    races = [F.min(F.expr(_race("_term", "_log", f"(_lane * {LANES} + {i})"))).alias(f"_{i}") for i in range(LANES)]
    marks = F.array(*[F.col(f"_{i}").bitwiseAND(F.lit(0xFFFFFFFF)) for i in range(LANES)])
    won = lanes.groupBy(*keys, "_lane").agg(*races).select(*keys, F.struct("_lane", marks.alias("marks")).alias("_part"))
    parts = won.groupBy(*keys).agg(F.array_sort(F.collect_list("_part")).alias("_parts"))
    return parts.select(*keys, F.flatten(F.col("_parts.marks")).alias("fingerprint"))


def likeness(a: str, b: str) -> F.Column:
    """The share of equal samples of two fingerprints, from 0 to 1."""
    same = F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda x: x))
    return (same / F.size(a)).cast("double")


def as_text(fingerprint: str) -> F.Column:
    """A fingerprint as a string of eight hexadecimal digits a sample."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lower(F.lpad(F.hex(x), 8, "0"))), "")
