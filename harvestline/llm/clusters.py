"""Clusters of vectors around centroids, with exact integer arithmetic.

Whether a vector lies nearer to one centroid or to another depends on its side
of the plane halfway between them. The normals and thresholds of all pairs are
worked out once per round. A vector then plays a tournament: the centroid that
leads so far meets the next one, and the sign of one inner product tells which
of them goes on. Only the distance to the winner is computed in full.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestline.llm.storage import stored

LONGEST = (1 << 63) - 1
# Vectors that are compared at a time.
ROWS = 4096


class Bisectors:
    """The planes halfway between all pairs of ``centroids``."""

    def __init__(self, centroids: list[list[int]]) -> None:
        exact = np.array(centroids, dtype=object)
        squares = (exact * exact).sum(axis=1)
        self.normals = 2 * (exact[None, :] - exact[:, None])
        self.thresholds = squares[None, :] - squares[:, None]
        self.centroids = exact
        self.reach = max((abs(x) for c in centroids for x in c), default=0)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(number of the nearest centroid, squared distance) of each vector.

        On the plane itself the smaller number goes on. Components too large
        for 64-bit sums are handled as Python's own integers.
        """
        largest = max(int(np.abs(vectors.astype(float)).max(initial=0)), self.reach) + 1
        kind = np.int64 if 4 * largest**2 * vectors.shape[1] < LONGEST else object
        vectors, normals = vectors.astype(kind), self.normals.astype(kind)
        thresholds, centroids = self.thresholds.astype(kind), self.centroids.astype(kind)
        leader = np.zeros(len(vectors), np.int64)
        for rival in range(1, len(centroids)):
            side = (vectors * normals[leader, rival]).sum(axis=1) - thresholds[leader, rival]
            leader[side > 0] = rival
        apart = vectors - centroids[leader]
        return leader, (apart * apart).sum(axis=1)


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for start in range(0, len(batch), ROWS):
        part = batch.slice(start, ROWS)
        yield part, part["vector"].flatten().to_numpy().reshape(len(part), -1)


def _summed(planes: Bisectors) -> Callable:
    """Sums of the components and numbers of the vectors of each cluster."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(planes.centroids.shape, dtype=object)
        counts = np.zeros(len(sums), np.int64)
        for batch in batches:
            for _, vectors in _blocks(batch):
                cluster, _ = planes.nearest(vectors)
                for c in np.unique(cluster):
                    own = vectors[cluster == c]
                    counts[c] += len(own)
                    small = np.abs(own.astype(float)).max() * len(own) < LONGEST / 2
                    sums[c] += own.sum(axis=0).astype(object) if small else own.astype(object).sum(axis=0)
        for c in np.flatnonzero(counts):
            yield pa.record_batch(
                {
                    "cluster": pa.array([c] * sums.shape[1], pa.int32()),
                    "at": pa.array(range(sums.shape[1]), pa.int32()),
                    "total": pa.array([str(x) for x in sums[c]]),
                    "n": pa.array([counts[c]] * sums.shape[1], pa.int64()),
                }
            )

    return add


def _assigned(planes: Bisectors) -> Callable:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, vectors in _blocks(batch):
                cluster, distance = planes.nearest(vectors)
                yield pa.record_batch(
                    {
                        "id": part["id"],
                        "cluster": pa.array(cluster, pa.int32()),
                        "distance": pa.array([min(int(d), LONGEST) for d in distance], pa.int64()),
                    }
                )

    return assign


def _moved(vectors: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Every centroid at the floored mean of its vectors; without any, as it was."""
    sums = (
        vectors.mapInArrow(_summed(Bisectors(centroids)), "cluster int, at int, total string, n long")
        .groupBy("cluster", "at")
        .agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n"))
    )
    moved = [list(c) for c in centroids]
    # One row for each component of each centroid, however many vectors there are.
    for row in sums.collect():
        moved[row["cluster"]][row["at"]] = int(row["total"]) // row["n"]
    return moved


def cluster_vectors(
    vectors: DataFrame,
    clusters: int = 16,
    rounds: int = 3,
    dimensions: int = 64,
    seed: int = 1,
    key: str = "id",
    vector: str = "vector",
) -> tuple[DataFrame, list[list[int]]]:
    """``(key, cluster, distance)`` of every vector, and the final centroids.

    ``vector`` is an ``array<long>``; only vectors of ``dimensions`` components,
    none of them null, take part. The first centroids are the vectors whose
    ``seed:key`` has the smallest SHA-256. Each round moves all centroids
    to the mean of their vectors, rounded down, and at last the vectors are
    assigned once more. ``distance`` is squared; equal distances favour the
    smaller number, and a distance beyond a long is given as the largest long.
    Fewer vectors than ``clusters`` give fewer centroids, an empty table none.
    Repeated rows count, and come back, as often as they occur; a null key is
    chosen as a first centroid last.
    """
    kept = stored(
        vectors.where((F.size(vector) == dimensions) & F.forall(vector, lambda x: x.isNotNull())).select(
            F.col(key).cast("long").alias("id"), F.col(vector).cast("array<bigint>").alias("vector")
        ),
        "vectors",
    )
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = kept.orderBy(drawn.asc_nulls_last(), "vector").limit(clusters).collect()
    centroids = [list(row["vector"]) for row in first]
    if not centroids:
        return kept.select(F.col("id").alias(key), F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), []
    for _ in range(rounds):
        centroids = _moved(kept, centroids)
    found = kept.mapInArrow(_assigned(Bisectors(centroids)), "id long, cluster int, distance long")
    return stored(found, "clusters").withColumnRenamed("id", key), centroids


def with_inertia(assigned: DataFrame) -> DataFrame:
    """Add ``cluster_inertia`` and ``inertia``: ``distance`` summed over the
    row's cluster and over all rows."""
    exact = F.sum(F.col("distance").cast("decimal(38,0)"))
    # One row for each cluster.
    sums = {row["cluster"]: int(row["s"]) for row in assigned.groupBy("cluster").agg(exact.alias("s")).collect()}
    own = F.create_map([F.lit(x).cast("bigint") for pair in sums.items() for x in pair])
    return assigned.withColumns(
        {
            "cluster_inertia": own.cast("map<bigint,bigint>")[F.col("cluster").cast("bigint")],
            "inertia": F.lit(sum(sums.values())).cast("long"),
        }
    )
