"""Documents sampled so that their tokens meet target shares of several columns.

Iterative proportional fitting: the tokens of every combination of source,
language and topic are counted once; their weights are then raked to each
column's target shares in turn until all shares fit.  A document is kept with
a probability in proportion to its combination's weight, by a hash of its id
and text, so the kept tokens have the target shares and a rerun keeps the same
documents.  Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.side import bounded_broadcast
from .stored import stored

#: Largest share a value of each column aims at, before shares are scaled to 1.
MOST = {"source": 0.25, "lang": 0.7, "topic": 0.9}
#: Largest error of a fitted share.
TOLERANCE = 1e-6
#: Rounds of raking between two looks at the error.
SWEEPS = 4
#: Looks without a smaller error after which raking ends.
PATIENCE = 2


def with_topic(docs: DataFrame) -> DataFrame:
    """Add ``topic`` where the table has none: what kind of text a document is, by its characters."""
    if "topic" in docs.columns:
        return docs
    letters = F.length("text") + 1
    share = lambda chars: (letters - 1 - F.length(F.translate("text", chars, ""))) / letters
    return docs.withColumn("topic", F.when(F.coalesce(F.length("text"), F.lit(0)) == 0, "empty")
                           .when(share("|\t") > 0.02, "table").when(share("{}();=<>") > 0.03, "code")
                           .when(share("0123456789") > 0.1, "numbers").otherwise("prose"))


def flattened_shares(cells: DataFrame, column: str, most: float) -> DataFrame:
    """Target shares of a column's values: the present ones, none above ``most``, scaled to 1."""
    sums = cells.groupBy(column).agg(F.sum("tokens").alias("n"))
    total = sums.agg(F.sum("n").alias("total"))
    capped = sums.join(F.broadcast(total)).withColumn("share", F.least(F.col("n") / F.col("total"), F.lit(most)))
    scale = capped.agg(F.sum("share").alias("scale"))
    return capped.join(F.broadcast(scale)).select(column, (F.col("share") / F.col("scale")).alias("share"))


def rake(cells: DataFrame, targets: dict[str, DataFrame]) -> DataFrame:
    """``cells`` with ``weight``, so that weighted ``tokens`` meet every column's target shares.

    ``targets`` gives ``(column, share)`` for each raked column; values without
    a target get weight 0.  There is one row for each combination of values, so
    the table stays small however many documents there are.  If no weights meet
    all targets, the last round's are returned, which meet the last column's, and a
    warning tells how far off the others are.
    """
    names = list(targets)
    for name, shares in targets.items():
        target = shares.select(F.col(name).alias("_value"), F.col("share").alias(f"_{name}"))
        cells = cells.join(F.broadcast(target), F.col(name).eqNullSafe(F.col("_value")), "left").drop("_value")
    cells = cells.fillna(0.0, [f"_{n}" for n in names]).withColumn("weight", F.lit(1.0)).coalesce(1)
    cells, error, stuck = stored(cells, "rake-start"), None, 0
    share = lambda name: F.expr(f"sum(tokens * weight) over (partition by `{name}`) / sum(tokens * weight) over ()")
    while True:
        # One row a combination: a single task spares dozens of tiny shuffles.
        step = cells.coalesce(1)
        for _ in range(SWEEPS):
            for name in names:
                step = step.withColumn("_now", share(name)).withColumn(
                    "weight", F.when(F.col("_now") > 0, F.col("weight") * F.col(f"_{name}") / F.col("_now")).otherwise(0.0))
        for name in names:
            step = step.withColumn(f"_off_{name}", F.abs(share(name) - F.col(f"_{name}")))
        step = stored(step.drop("_now"), "rake-step")
        worst = step.agg(F.max(F.greatest(F.lit(0.0), *[F.col(f"_off_{n}") for n in names]))).first()[0] or 0.0
        cells = step.drop(*[f"_off_{n}" for n in names])
        # Sparse tables fit slowly: only an error that has stopped shrinking cannot be met.
        stuck = stuck + 1 if error is not None and worst > 0.999 * error else 0
        error = worst if error is None else min(error, worst)
        if worst > TOLERANCE and stuck >= PATIENCE:
            warnings.warn(f"target shares cannot be met together; the largest error is {worst:.4f}", stacklevel=2)
        if worst <= TOLERANCE or stuck >= PATIENCE:
            return cells.drop(*[f"_{n}" for n in names])


def _text(text_col: str) -> F.Column:
    return F.coalesce(F.col(text_col), F.lit(""))


def draw(id_col: str = "doc_id", text_col: str = "text") -> F.Column:
    """A document's number from 0 to 1: it is kept where its probability is larger."""
    return F.shiftrightunsigned(F.xxhash64(id_col, F.crc32(F.encode(_text(text_col), "utf-8"))), 11) / F.lit(float(1 << 53))


def cell_probabilities(counted: DataFrame, most: dict[str, float]) -> DataFrame:
    """``weight`` and ``probability`` of each combination of the raked columns, which get a leading ``_``.

    ``counted`` has these columns and the ``tokens`` of each document.

    The combination with the largest weight is kept whole, the others in
    proportion.  A null value is a value of its own.
    """
    cells = stored(counted.groupBy(*most).agg(F.sum("tokens").alias("tokens")), "mix-cells")
    cells = rake(cells, {name: flattened_shares(cells, name, share) for name, share in most.items()})
    top = cells.agg(F.max("weight").alias("top"))
    return bounded_broadcast(cells.join(F.broadcast(top)).select(
        *[F.col(n).alias(f"_{n}") for n in most], "weight", (F.col("weight") / F.col("top")).alias("probability")))


def token_count(text_col: str = "text") -> F.Column:
    """Spaces of a text and its end, about its number of words."""
    return (F.length(_text(text_col)) - F.length(F.translate(_text(text_col), " \t\n\x0b\x0c\r", "")) + 1).cast("long")


def _same_cell(docs: DataFrame, cells: DataFrame, most: dict[str, float]) -> list[F.Column]:
    return [docs[n].eqNullSafe(cells[f"_{n}"]) for n in most]


def mixing_probabilities(docs: DataFrame, most: dict[str, float] = MOST,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, the raked columns, ``tokens``, ``weight``, ``probability`` and ``kept``.

    Null texts count as empty, repeated rows are kept or left out together, and
    other columns are ignored.
    """
    rows = stored(docs.select(F.col(id_col), *most, token_count(text_col).alias("tokens"),
                              draw(id_col, text_col).alias("_draw")), "mix-rows")
    cells = cell_probabilities(rows, most)
    return rows.join(cells, _same_cell(rows, cells, most)).select(
        id_col, *most, "tokens", "weight", "probability", (F.col("_draw") < F.col("probability")).alias("kept"))


def sample_mix(docs: DataFrame, most: dict[str, float] = MOST) -> DataFrame:
    """The documents that the mix keeps, with all their columns."""
    cells = cell_probabilities(docs.select(*most, token_count().alias("tokens")), most)
    kept = docs.join(cells, _same_cell(docs, cells, most)).where(draw() < cells["probability"])
    return kept.select(*[docs[c] for c in docs.columns])


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents to keep so that no source, language or kind of text dominates."""
    return mixing_probabilities(with_topic(spark.read.parquet(f"{data_dir}/documents.parquet")))
