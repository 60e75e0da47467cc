"""Exact top-k search by inner product with the threshold algorithm.

Per dimension, the vectors of a block are kept as a sorted list. A query reads
its lists from the best end, scores every vector it meets in full, and stops
once the values at its reading positions cannot add up to the k-th best score.
Queries and vectors are dealt into blocks, and every two blocks meet in a task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 8192
FIRST_DEPTH = 32


def scaled_components(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of every component, null for an unusable vector.

    A vector is unusable when it is null or holds a null, NaN or infinity.
    """
    usable = vector.isNotNull() & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    )
    return F.when(
        usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    )


def _best(scores: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties by smaller id."""
    if len(scores) > k:
        places = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    else:
        places = np.arange(len(scores))
    return places[np.lexsort((ids[rows[places]], -scores[places]))[:k]]


def search(
    vectors: np.ndarray, ids: np.ndarray, lists: np.ndarray, query: np.ndarray, own: int, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """(ids, scores) of the k best vectors for one query, without row ``own``.

    ``lists`` holds the row numbers by ascending component, one column for each
    dimension.
    """
    n = len(vectors)
    used = np.flatnonzero(query) if query.any() else np.arange(len(query))
    up, down = used[query[used] > 0], used[query[used] <= 0]
    unseen = ids != own
    rows, scores = np.empty(0, np.int64), np.empty(0, vectors.dtype)
    start, depth = 0, FIRST_DEPTH
    while start < n and unseen.any():
        end = min(n, start + depth)
        met = np.zeros(n, bool)
        met[lists[n - end : n - start, up]] = True
        met[lists[start:end, down]] = True
        fresh = np.flatnonzero(met & unseen)
        unseen[fresh] = False
        rows = np.concatenate([rows, fresh])
        scores = np.concatenate([scores, vectors[fresh] @ query])
        best = _best(scores, rows, ids, k)
        rows, scores = rows[best], scores[best]
        reach = vectors[lists[n - end, up], up] @ query[up] + vectors[lists[end - 1, down], down] @ query[down]
        if len(rows) == k and reach < scores[-1]:
            break
        start, depth = end, depth * 2
    return ids[rows], scores


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Vectors of equal length as a matrix that keeps inner products exact."""
    values = column.combine_chunks()
    matrix = values.flatten().to_numpy().reshape(len(values), -1)
    largest = float(np.abs(matrix.astype(float)).max(initial=0))
    return matrix.astype(float) if largest**2 * max(matrix.shape[1], 1) < 2**52 else matrix


def _joined(parts: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([np.empty(0, np.int64), *parts]).astype(np.int64)


def top_k(
    vectors: DataFrame, queries: DataFrame, k: int = 20, key: str = "id", vector: str = "vector"
) -> DataFrame:
    """``(query_id, rank, key, score)``: the k best of ``vectors`` for each query.

    Both tables hold ``key`` and an ``array<long>``; rows with a null vector
    take no part. A query never finds rows of its own key, and only vectors of
    its length. Ties go to the smaller key, and fewer than k candidates are all
    returned. Rows with a repeated key are candidates of their own, and a
    repeated query is answered once.
    """
    items = vectors.where(F.col(vector).isNotNull()).select(
        F.col(key).cast("long").alias("id"), F.col(vector).alias("v"), F.size(vector).alias("dim")
    )
    asked = queries.where(F.col(vector).isNotNull()).select(
        F.col(key).cast("long").alias("id"), F.col(vector).alias("v"), F.size(vector).alias("dim")
    ).dropDuplicates(["id"])
    item_blocks, query_blocks = (max(1, -(-x.count() // BLOCK)) for x in (items, asked))

    def dealt(rows: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        return rows.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(n))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(m - 1).cast("long")))
        )

    def meet(questions: pa.Table, block: pa.Table) -> pa.Table:
        found = []
        if len(questions) and len(block):
            ids, matrix = block["id"].to_numpy(), _matrix(block["v"])
            asked_for = _matrix(questions["v"])
            if matrix.dtype != asked_for.dtype:
                matrix, asked_for = (_matrix(t["v"]).astype(np.int64) for t in (block, questions))
            lists = np.argsort(matrix, axis=0, kind="stable")
            for own, query in zip(questions["id"].to_numpy(), asked_for):
                found.append((own, *search(matrix, ids, lists, query, own, k)))
        return pa.table(
            {
                "query_id": _joined([np.full(len(i), own) for own, i, _ in found]),
                "id": _joined([i for _, i, _ in found]),
                "score": _joined([s for *_, s in found]),
            }
        )

    keys = ["dim", "item_block", "query_block"]
    partial = (
        dealt(asked, "query_block", query_blocks, "item_block", item_blocks)
        .groupBy(*keys)
        .cogroup(dealt(items, "item_block", item_blocks, "query_block", query_blocks).groupBy(*keys))
        .applyInArrow(meet, "query_id long, id long, score long")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        partial.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(key), "score")
    )
