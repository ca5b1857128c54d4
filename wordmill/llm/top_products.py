"""Exact search for the vectors with the largest inner products.

Every dimension is a term whose postings are the vectors' components.  Within a
block of vectors, a term adds between its least and its largest product to a
score.  MaxScore splits a query's terms by these bounds: a vector that gets the
least from every essential term cannot reach the query's tenth best score with
the others, so only essential postings are traversed for all vectors.  The other
terms are probed while a vector can still compete.  The tenth best score rises
as vectors are scored, and moves more terms to the non-essential side.

Each query first searches one block, and takes the score to beat from there to
all others.  The best of all blocks are merged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from .stored import stored

#: Components held by a block of vectors or of queries (32 MB of them).  Blocks of both
#: are equally large, which copies the fewest rows when every one meets every other.
BLOCK_VALUES = 1 << 22
#: Vectors scored between two looks at the score to beat, and terms probed at once.
CHUNK, PROBED = 4_096, 8


def _matrix(rows: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows of whole numbers; shorter ones are filled up with zeros."""
    out = np.zeros((len(rows), width), np.int64)
    for i, r in enumerate(rows):
        out[i, :len(r)] = r
    return out


def essential_terms(least: np.ndarray, most: np.ndarray, to_beat: float | None) -> int:
    """How many leading terms are essential.

    ``least`` and ``most`` bound what each term adds to a score.  A vector at its
    least in all essential terms stays below ``to_beat`` whatever the others add.
    """
    if to_beat is None:
        return len(least)
    reach = np.concatenate([[0], np.cumsum(least)]) + np.concatenate([np.cumsum(most[::-1])[::-1], [0]])
    below = np.flatnonzero(reach < to_beat)
    return int(below[0]) if len(below) else len(least)


def max_score(query: np.ndarray, postings: np.ndarray, low: np.ndarray, high: np.ndarray,
              ids: np.ndarray, own: int, k: int, to_beat: float | None = None) -> list[tuple[int, int]]:
    """The ``k`` best (score, id) of a block for one query, ties to the smaller id.

    ``postings`` has a row for each dimension, ``low`` and ``high`` bound its
    components.  Vectors that score less than ``to_beat`` may be left out.
    """
    least, most = np.minimum(query * low, query * high), np.maximum(query * low, query * high)
    order = np.argsort(least - most, kind="stable")
    least, most, weights = least[order], most[order], query[order]
    rest = np.concatenate([np.cumsum(most[::-1])[::-1], [0]])
    best_scores, best_ids = np.zeros(0, postings.dtype), np.zeros(0, np.int64)
    for first in range(0, len(ids), CHUNK):
        done = essential_terms(least, most, to_beat)
        if to_beat is not None and rest[0] < to_beat:
            break
        chunk, names = postings[:, first:first + CHUNK], ids[first:first + CHUNK]
        scores, alive = weights[:done] @ chunk[order[:done]], np.flatnonzero(names != own)
        scores = scores[alive]
        while True:
            if to_beat is not None:
                able = scores + rest[done] >= to_beat
                scores, alive = scores[able], alive[able]
            if done == len(order) or not len(alive):
                break
            probed = slice(done, done + PROBED)
            scores = scores + weights[probed] @ chunk[order[probed]][:, alive]
            done = min(done + PROBED, len(order))
        best_scores, best_ids = np.concatenate([best_scores, scores]), np.concatenate([best_ids, names[alive]])
        best = np.lexsort((best_ids, -best_scores))[:k]
        best_scores, best_ids = best_scores[best], best_ids[best]
        if len(best) == k:
            to_beat = best_scores[-1] if to_beat is None else max(to_beat, best_scores[-1])
    return [(int(s), int(i)) for s, i in zip(best_scores, best_ids)]


def _search(k: int):
    def run(key, queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        columns = ["query_id", "vec_id", "score"]
        if not len(queries) or not len(vectors):
            return pd.DataFrame(columns=columns)
        width = max(max(map(len, queries["weights"])), max(map(len, vectors["terms"])))
        ids, matrix, asked = vectors["vec_id"].to_numpy(np.int64), _matrix(vectors["terms"], width), _matrix(queries["weights"], width)
        low, high = matrix.min(axis=0), matrix.max(axis=0)
        # Floating products are faster, and exact while every sum is below 2^53.
        if width and float(np.abs(asked).max()) * float(np.abs(matrix).max()) * width < 2**53:
            matrix, asked, low, high = (x.astype(np.float64) for x in (matrix, asked, low, high))
        postings = np.ascontiguousarray(matrix.T)
        to_beat = [None if pd.isna(b) else int(b) for b in queries["to_beat"]]
        return pd.DataFrame([(q, i, s) for q, row, beat in zip(queries["query_id"].tolist(), asked, to_beat)
                             for s, i in max_score(row, postings, low, high, ids, q, k, beat)], columns=columns)
    return run


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` best other vectors of each query.

    Both tables have ``vec_id`` and ``terms``, an array of whole numbers.  Ties
    go to the smaller id.  A row with the query's own id is never found.  Ids are
    expected once in each table.  With fewer than ``k`` other vectors, all are
    returned.
    """
    n, width = vectors.agg(F.count(F.lit(1)), F.max(F.size("terms"))).first()
    block = max(1, BLOCK_VALUES // max(1, width or 1))
    parts, blocks = max(1, -(-n // block)), max(1, -(-queries.count() // block))
    dealt = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")
    every = lambda count: F.sequence(F.lit(0), F.lit(count - 1))
    home = dealt(parts)

    def search(asked: DataFrame, stored_in: DataFrame) -> DataFrame:
        return asked.groupBy("part", "block").cogroup(stored_in.groupBy("part", "block")).applyInPandas(
            _search(k), "query_id long, vec_id long, score long")

    asked = queries.select(F.col("vec_id").alias("query_id"), F.col("terms").alias("weights"),
                           dealt(blocks).alias("block"), home.alias("home"))
    held = vectors.select("vec_id", "terms", home.alias("part"), F.explode(every(blocks)).alias("block"))
    first = stored(search(asked.withColumns({"part": F.col("home"), "to_beat": F.lit(None).cast("long")}), held), "search-first")
    # The k-th best score of the first block is the least that another block must reach.
    beat = first.groupBy("query_id").agg(
        F.when(F.count(F.lit(1)) >= k, F.min("score")).alias("to_beat"))
    others = asked.join(beat, "query_id", "left").withColumn("part", F.explode(F.array_remove(every(parts), F.col("home"))))
    found = first.unionByName(search(others, held)) if parts > 1 else first
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others.

    Components are scaled by 1024 and rounded down, so scores are whole
    numbers.  Vectors that are null or have a null or non-finite component
    take no part.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    terms = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024))
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet").where(
        F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite).select("vec_id", terms.alias("terms"))
    rows = stored(rows.dropDuplicates(["vec_id"]), "search-vectors")
    return top_products(rows, rows.where("vec_id % 100 = 0"))
