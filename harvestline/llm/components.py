"""Connected components of a large graph."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestline.llm.storage import stored


# Links that one task contracts by itself.
TASK_LINKS = 2_000_000


def smallest_reachable(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(nodes, smallest node that each reaches) over the links ``a[i]``-``b[i]``."""
    nodes, places = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = places[: len(a)], places[len(a) :]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[x], label[y])
        found = label.copy()
        for ends in (x, y, label[x], label[y]):
            np.minimum.at(found, ends, low)
        found = found[found]
        if (found == label).all():
            return nodes, nodes[label]
        label = found


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the links of a task by stars around their smallest nodes."""
    held = [(b["a"].to_numpy(), b["b"].to_numpy()) for b in batches if len(b)]
    if held:
        nodes, roots = smallest_reachable(*map(np.concatenate, zip(*held)))
        inner = nodes != roots
        yield pa.record_batch({"a": pa.array(nodes[inner]), "b": pa.array(roots[inner])})


def _to_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest of them and the node.

    ``larger_only`` links the neighbours above the node (``edges`` in both
    directions); otherwise ``edges`` run from a node to smaller ones, and the
    node itself is linked too.
    """
    smallest = edges.groupBy("a").agg(F.min("b").alias("m"))
    if larger_only:
        found = edges.where("b > a").join(smallest, "a")
        return found.select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct()
    found = edges.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return found.union(smallest.select("a", F.col("m").alias("b"))).where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for all nodes of ``edges(a, b)``.

    The component is its smallest node. Every task contracts a bounded share
    of the links to stars. Between tasks, rounds link nodes to ever smaller
    neighbours until every component is one star, which takes a number of
    rounds logarithmic in the longest path. Hubs are reduced by partial
    aggregation and split joins, never gathered in one task.
    """
    down, before = stored(edges.where("a <> b").select("a", "b"), "links"), None
    while True:
        n, code = down.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        tasks = -(-n // TASK_LINKS)
        if tasks > 1 and (n, code) != before:
            before = n, code
            both = down.union(down.select("b", "a"))
            stars = _to_smallest(_to_smallest(both, True), False)
            down = stored(stars.coalesce(tasks).mapInArrow(_contract, "a long, b long").distinct(), "links")
            continue
        if tasks == 1:
            down = stored(down.coalesce(1).mapInArrow(_contract, "a long, b long"), "links")
        return down.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
            down.select("b", "b").distinct()
        )
