"""k-means over whole-number vectors, computed on bit planes.

Plane b of a vector holds bit b of each of its 64 components and is one 64-bit
word.  Components are in two's complement, so the highest plane counts as
negative.  The inner product of two vectors is then a weighted sum of the bits
that pairs of their planes share::

    x . c  =  sum over a, b of  weight(a) * weight(b) * popcount(x[a] AND c[b])

and the squared distance is x.x - 2 x.c + c.c, exact in whole numbers.  The
planes are packed once and kept in the shared work folder.  Every pass reads them
in all tasks and returns one row of sums for each centroid and batch, so only the
few centroids ever reach the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .stored import stored

#: Components of a vector: one for each bit of a plane.
WIDTH = 64
#: Components must lie below this, so that squared distances fit 64 bits.
LIMIT = 1 << 27
#: Vectors compared at once.
BLOCK = 8_192


def weights(planes: int) -> np.ndarray:
    """What a bit of each plane is worth."""
    out = np.int64(1) << np.arange(planes, dtype=np.int64)
    out[-1] = -out[-1]
    return out


def pack(vectors: np.ndarray, planes: int) -> np.ndarray:
    """Vectors (rows of 64 whole numbers) as rows of bit planes."""
    bits = (vectors[:, None, :] >> np.arange(planes)[:, None]) & 1
    return np.packbits(bits.astype(np.uint8), axis=2).view(np.uint64)[:, :, 0]


def unpacked_sum(packed: np.ndarray) -> np.ndarray:
    """Component-wise sum of the vectors behind some rows of planes."""
    bits = np.unpackbits(np.ascontiguousarray(packed).view(np.uint8), axis=1)
    return weights(packed.shape[1]) @ bits.sum(0, dtype=np.int64).reshape(packed.shape[1], WIDTH)


def products(packed: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Inner products of all rows of ``packed`` with all rows of ``other``."""
    worth, columns = weights(packed.shape[1]), np.ascontiguousarray(packed.T)
    out = np.zeros((len(other), len(packed)), np.int64)
    for i, centre in enumerate(other):
        for plane, value in zip(centre, worth):
            if plane:
                shared = np.bitwise_count(columns & plane)
                out[i] += value * (worth @ shared.astype(np.int64))
    return out.T


def norms(packed: np.ndarray) -> np.ndarray:
    """Inner product of every row with itself."""
    worth, columns = weights(packed.shape[1]), np.ascontiguousarray(packed.T)
    out = np.zeros(len(packed), np.int64)
    for plane, value in zip(columns, worth):
        out += value * (worth @ np.bitwise_count(columns & plane).astype(np.int64))
    return out


def nearest(packed: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of and squared distance to each vector's nearest centroid, ties to the smaller number."""
    distance = norms(packed)[:, None] - 2 * products(packed, centres) + norms(centres)
    best = distance.argmin(1)
    return best, distance[np.arange(len(packed)), best]


def _batches(batches: Iterator[pa.RecordBatch], planes: int):
    """Batches of at most BLOCK rows, each with its planes as an array."""
    for batch in batches:
        for first in range(0, batch.num_rows, BLOCK):
            part = batch.slice(first, BLOCK)
            column = part.column("planes").cast(pa.binary())
            yield part, np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(-1, planes)


class Clusters:
    """Packed vectors in the work folder, and their centroids as rows of whole numbers."""

    def __init__(self, vectors: DataFrame, column: str, first: str, count: int):
        usable = F.col(column).isNotNull() & (F.size(column) == WIDTH) & F.forall(
            column, lambda x: F.coalesce(F.abs(x) < LIMIT, F.lit(False)))
        vectors = vectors.where(usable)
        # Both need only one small row for each task, or the first few rows.
        largest = vectors.agg(F.max(F.greatest(F.array_max(column), -F.array_min(column)))).first()[0]
        self.planes = planes = int(largest or 0).bit_length() + 1
        start = vectors.orderBy(F.expr(first), F.col(column)).select(column).limit(count).collect()
        self.centres = np.array([r[0] for r in start], np.int64).reshape(-1, WIDTH)
        kept = [f for f in vectors.schema.fields if f.name not in (column, "planes")]

        def to_planes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, batch.num_rows, BLOCK):
                    part = batch.slice(at, BLOCK)
                    rows = part.column(column).flatten().to_numpy(zero_copy_only=False).reshape(-1, WIDTH)
                    packed = [p.tobytes() for p in pack(rows.astype(np.int64), planes)]
                    yield pa.RecordBatch.from_arrays([*(part.column(f.name) for f in kept), pa.array(packed, pa.binary())],
                                                     [*(f.name for f in kept), "planes"])

        schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in kept)
        self.packed = stored(vectors.select(column, *[f"`{f.name}`" for f in kept]).mapInArrow(
            to_planes, f"{schema}planes binary"), "bit-planes")

    def totals(self) -> list:
        """Size, distance sum and component sums of each centroid's vectors; empty ones have no row."""
        planes, centres = self.planes, pack(self.centres, self.planes)

        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((len(centres), WIDTH + 2), np.int64)
            for _, packed in _batches(batches, planes):
                best, distance = nearest(packed, centres)
                for i in np.unique(best):
                    own = best == i
                    sums[i] += np.concatenate([[own.sum(), distance[own].sum()], unpacked_sum(packed[own])])
            used = np.flatnonzero(sums[:, 0])
            yield pa.record_batch({"cluster": used.astype(np.int32), "size": sums[used, 0], "inertia": sums[used, 1],
                                   "total": pa.array(sums[used, 2:].tolist(), pa.list_(pa.int64()))})

        parts = self.packed.select("planes").mapInArrow(add_up, "cluster int, size bigint, inertia bigint, total array<bigint>")
        columns = F.array(*[F.sum(F.get("total", F.lit(i))) for i in range(WIDTH)])
        return parts.groupBy("cluster").agg(F.sum("size").alias("size"), F.sum("inertia").alias("inertia"),
                                            columns.alias("total")).collect()

    def refine(self, rounds: int) -> None:
        """Move every centroid to the rounded-down mean of its vectors, some times over."""
        for _ in range(rounds):
            before = self.centres.copy()
            for r in self.totals():
                self.centres[r.cluster] = np.array(r.total, np.int64) // r.size
            if (before == self.centres).all():
                return  # further rounds would change nothing

    def assigned(self) -> DataFrame:
        """Every vector's row with ``cluster`` and squared ``distance`` instead of its planes."""
        planes, centres = self.planes, pack(self.centres, self.planes)
        kept = [f for f in self.packed.schema.fields if f.name not in ("planes", "cluster", "distance")]

        def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part, packed in _batches(batches, planes):
                best, distance = nearest(packed, centres)
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(f.name) for f in kept), pa.array(best.astype(np.int32)), pa.array(distance)],
                    [*(f.name for f in kept), "cluster", "distance"])

        schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in kept)
        return self.packed.mapInArrow(assign, f"{schema}cluster int, distance bigint")


def cluster_vectors(vectors: DataFrame, column: str, first: str, count: int = 8, rounds: int = 10) -> tuple[DataFrame, Clusters]:
    """Assign vectors of 64 whole numbers to ``count`` centroids.

    The first vectors by the SQL expression ``first`` are the starting centroids;
    vectors that are null, of another length or hold a null or a component of
    2^27 or more take no part.  Repeated rows count as often as they occur.  With
    fewer vectors than centroids, each vector starts one.
    """
    clusters = Clusters(vectors, column, first, count)
    clusters.refine(rounds)
    return clusters.assigned(), clusters


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight clusters of the embeddings, in steps of 1/1024, with each cluster's spread."""
    table = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    # Infinite and undefined components turn to null, which leaves their vector out.
    whole = F.transform("embedding", lambda x: F.when(F.abs(x.cast("double")) < LIMIT, F.floor(x.cast("double") * 1024)))
    assigned, clusters = cluster_vectors(table.select("vec_id", whole.alias("steps")), "steps",
                                         "sha2(concat('3:', vec_id), 256)")
    spread = {r.cluster: r.inertia for r in clusters.totals()}
    rows = [(i, spread.get(i, 0), sum(spread.values()), hashlib.sha256(",".join(map(str, c)).encode()).hexdigest())
            for i, c in enumerate(clusters.centres.tolist())]
    about = spark.createDataFrame(rows, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return assigned.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
