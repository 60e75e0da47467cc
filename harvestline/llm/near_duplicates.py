"""Near-duplicate documents by an inverted join over MinHash signatures.

1. Every text becomes its set of word runs and a signature of that set.
   Documents with equal sets are represented by the one with the smallest id.
2. Representatives are posted under each (coordinate, value) of their
   signature. Similar sets agree in ``needed_matches`` values, so two such documents
   share one of their rarest values: only that prefix is posted, and documents
   that share fewer values with anyone are skipped.
3. For documents that meet under a value, colliding coordinates are counted.
   Pairs with enough of them join their documents to a family. Values that
   more than ``BLOCK`` documents share join all of these, so that no pair is
   counted under one common value after another.
4. Inside a family, pairs with enough collisions are compared on whole sets,
   block against block, so no task holds an unbounded family and no pair leaves
   its task unless it is a link.
5. Components of the links are the groups of near duplicates.

The exact form posts the rarest word runs themselves in place of coordinates. It
misses nothing, but its postings grow with the length of the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestline.llm.components import connected_components, smallest_reachable
from harvestline.llm.shingles import shingle_set, signature
from harvestline.llm.storage import stored

COORDINATES = 32
# Chance that a pair just similar enough agrees in too few coordinates.
MISSED = 1e-6
# Documents in a block; two blocks are compared at a time.
BLOCK = 128
# Postings whose collisions one task counts at a time.
TASK_POSTINGS = 50_000


def needed_matches(similarity: float) -> int:
    """Coordinates in which similar sets agree, but for MISSED of the cases."""
    below = 0.0
    for t in range(COORDINATES + 1):
        below += comb(COORDINATES, t) * similarity**t * (1 - similarity) ** (COORDINATES - t)
        if below > MISSED:
            return max(t, 1)
    return COORDINATES


def set_summary(text: Column, words: int) -> Column:
    """``struct<size, key, signature, coordinates>`` of a text's word runs.

    ``coordinates`` holds the last byte of each value of the signature.
    """

    @F.arrow_udf("size long, key binary, signature array<int>, coordinates binary")
    def summarize(texts: pa.Array) -> pa.Array:
        sizes, keys, signatures, coordinates = [], [], [], []
        for value in texts:
            runs = shingle_set(value.as_py() or "", words)
            sizes.append(len(runs))
            keys.append(_set_key(runs) if len(runs) else None)
            signatures.append(signature(runs, COORDINATES) if len(runs) else None)
            coordinates.append(signatures[-1].astype(np.uint8).tobytes() if len(runs) else None)
        return pa.StructArray.from_arrays(
            [
                pa.array(sizes, pa.int64()),
                pa.array(keys, pa.binary()),
                pa.array(signatures, pa.list_(pa.int32())),
                pa.array(coordinates, pa.binary()),
            ],
            ["size", "key", "signature", "coordinates"],
        )

    return summarize.asNondeterministic()(text)


def _set_key(runs: np.ndarray) -> bytes:
    """128 bits that identify a set of word runs."""
    return blake2b(runs.tobytes(), digest_size=16).digest()


def full_set(text: Column, words: int) -> Column:
    """All word runs of a text, eight bytes each."""

    @F.arrow_udf("binary")
    def runs(texts: pa.Array) -> pa.Array:
        return pa.array(
            [shingle_set(t.as_py() or "", words).tobytes() for t in texts], pa.binary()
        )

    return runs(text)


def run_list(text: Column, words: int) -> Column:
    """All word runs of a text as an array."""

    @F.arrow_udf("array<long>")
    def runs(texts: pa.Array) -> pa.Array:
        sets = [shingle_set(t.as_py() or "", words).view(np.int64) for t in texts]
        return pa.array(sets, pa.list_(pa.int64()))

    return runs(text)


def size_band(size: Column, similarity: float) -> Column:
    """Sets that are similar enough lie in the same band or in adjacent ones."""
    return F.floor(F.log(size.cast("double")) / -np.log(similarity)).cast("int")


def _rarest_shared(values: DataFrame, matches: Column) -> DataFrame:
    """``(id, band, v)``: the values to post for every document, rarest first.

    ``values`` has ``id``, ``size``, ``band``, ``at`` and ``value``. Similar documents
    share ``matches`` values, which may depend on ``size``.
    """
    counted = values.groupBy("at", "value").count().where("count > 1")
    ranked = (
        values.join(counted, ["at", "value"])
        .groupBy("id", "size", "band")
        .agg(F.sort_array(F.collect_list(F.struct("count", "at", "value"))).alias("all"))
        .withColumn("matches", matches.cast("int"))
    )
    # The last ``matches - 1`` can be left out.
    return ranked.where(F.size("all") >= F.col("matches")).select(
        "id", "band", F.slice("all", F.lit(1), F.size("all") - (F.col("matches") - 1)).alias("v")
    )


def collisions(coordinates: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Equal coordinates of documents, given as one byte each in the last axis.

    Different values may share a byte, so a count is never too low.
    """
    return (coordinates == others).sum(axis=-1, dtype=np.uint8)


def _matching(table: pa.Table, matches: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of documents in one posting list with ``matches`` collisions or more.

    Lists of one length are stacked, and each document meets the one that
    stands 1, 2, ... places after it.
    """
    table = table.sort_by([(c, "ascending") for c in ("at", "value", "band")])
    keys = np.stack([table[c].to_numpy() for c in ("at", "value", "band")])
    ids = table["id"].to_numpy()
    coordinates = np.frombuffer(b"".join(table["coordinates"].to_pylist()), np.uint8).reshape(len(ids), -1)
    starts = np.flatnonzero(np.r_[True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)])
    sizes = np.diff(np.r_[starts, len(ids)])
    a, b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for size in np.unique(sizes):
        rows = starts[sizes == size][:, None] + np.arange(size)
        for step in range(1, size):
            x, y = rows[:, :-step].ravel(), rows[:, step:].ravel()
            enough = collisions(coordinates[x], coordinates[y]) >= matches
            a.append(ids[x[enough]])
            b.append(ids[y[enough]])
    return np.concatenate(a), np.concatenate(b)


def families(representatives: DataFrame, similarity: float) -> DataFrame:
    """``(id, family)`` of representatives that may have near duplicates.

    ``representatives`` has ``id``, ``size``, ``signature`` and ``coordinates``.
    """
    matches = needed_matches(similarity)
    values = representatives.select(
        "id",
        "size",
        size_band(F.col("size"), similarity).alias("band"),
        F.posexplode("signature").alias("at", "value"),
    )
    prefix = _rarest_shared(values, F.lit(matches)).join(representatives.select("id", "coordinates"), "id")
    posted = _posted(prefix)
    lists = posted.groupBy("at", "value", "band").agg(F.min("id").alias("b"), F.count("*").alias("n"))
    met = stored(posted.join(lists.where("n > 1"), ["at", "value", "band"]), "meetings")
    counted = met.where(F.col("n") <= BLOCK)

    def join(table: pa.Table) -> pa.Table:
        nodes, roots = smallest_reachable(*_matching(table, matches))
        return pa.table({"a": pa.array(nodes), "b": pa.array(roots)})

    tasks = F.lit(max(1, -(-counted.count() // TASK_POSTINGS)))
    edges = (
        counted.select("id", "at", "value", "band", "coordinates")
        .groupBy(F.pmod(F.xxhash64("at", "value", "band"), tasks))
        .applyInArrow(join, "a long, b long")
    )
    return _joined(edges.union(met.where(F.col("n") > BLOCK).select("id", "b")))


def exact_families(sets: DataFrame, similarity: float) -> DataFrame:
    """``(id, family)`` such that all similar sets share a family.

    ``sets`` has ``id``, ``size`` and ``runs``, an array of all word runs.
    """
    values = sets.select(
        "id",
        "size",
        size_band(F.col("size"), similarity).alias("band"),
        F.lit(0).alias("at"),
        F.explode("runs").alias("value"),
    )
    needed = F.floor((F.col("size") * round(100 * similarity) + 99) / 100)
    posted = _posted(_rarest_shared(values, needed))
    first = posted.groupBy("at", "value", "band").agg(F.min("id").alias("b"))
    return _joined(posted.join(first, ["at", "value", "band"]).select(F.col("id").alias("a"), "b"))


def _posted(prefix: DataFrame) -> DataFrame:
    """One row for each posted value, also in the band above the document's own."""
    others = [c for c in prefix.columns if c not in ("band", "v")]
    return stored(
        prefix.select(*others, "band", F.explode("v").alias("v")).select(
            *others, "v.at", "v.value", F.explode(F.array("band", F.col("band") + 1)).alias("band")
        ),
        "postings",
    )


def _joined(edges: DataFrame) -> DataFrame:
    return connected_components(edges).select(F.col("node").alias("id"), F.col("component").alias("family"))


def _links(
    sets: list[np.ndarray], ids: np.ndarray, coordinates: np.ndarray, matches: int, percent: int
) -> Iterator[tuple[int, int]]:
    """(id, smallest id of its group) for the linked documents of one block.

    Sets without ``matches`` collisions with any other are left out first.
    """
    partners = (collisions(coordinates[:, None], coordinates[None]) >= matches).sum(axis=1) > 1
    if not partners.any():
        return iter(())
    sets, ids = [s for s, p in zip(sets, partners) if p], ids[partners]
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    runs, place, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    column = np.cumsum(count > 1) - 1
    common = count[place] > 1
    owner, column = owner[common], column[place[common]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    width = 4096
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [start, start + width])
        has = np.zeros((len(sets), width), np.float32)
        has[owner[a:b], column[a:b] - start] = 1
        shared += has @ has.T
    either = sizes[:, None] + sizes[None, :] - shared
    linked = 100 * shared >= percent * either
    group = ids
    while True:
        smaller = np.where(linked, group[None, :], group[:, None]).min(axis=1)
        if (smaller == group).all():
            break
        group = smaller
    changed = np.flatnonzero(group != ids)
    return zip(ids[changed].tolist(), group[changed].tolist())


def links(members: DataFrame, similarity: float, matches: int) -> DataFrame:
    """Links ``(a, b)`` that connect all similar sets of each family.

    ``members`` has ``id``, ``family``, ``size``, ``coordinates`` and ``runs``. Large families
    are dealt into blocks and every two blocks of a family and size band meet;
    a family that fits one block is compared as it is.
    """
    percent = round(100 * similarity)
    band = size_band(F.col("size"), similarity)
    fits = members.groupBy("family").agg((F.count("*") <= BLOCK).alias("fits"))
    bands = F.when(F.col("fits"), F.array(F.lit(0))).otherwise(F.array(band, band + 1))
    banded = members.join(fits, "family").select("id", "family", F.explode(bands).alias("band"))
    blocks = (
        banded.groupBy("family", "band")
        .agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"), F.count("*").alias("n"))
        .where("n > 1")
    )
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    dealt = banded.join(blocks, ["family", "band"]).select(
        "id",
        "family",
        "band",
        F.explode(
            F.transform(
                F.sequence(F.lit(0), F.col("blocks") - 1),
                lambda other: F.struct(F.least(own, other).alias("x"), F.greatest(own, other).alias("y")),
            )
        ).alias("pair"),
    )
    compared = dealt.join(members.select("id", "coordinates", "runs"), "id")

    def compare(table: pa.Table) -> pa.Table:
        sets = [np.frombuffer(r.as_buffer(), np.uint64) for r in table["runs"]]
        coordinates = np.frombuffer(b"".join(table["coordinates"].to_pylist()), np.uint8).reshape(len(sets), -1)
        found = list(_links(sets, table["id"].to_numpy(), coordinates, matches, percent))
        return pa.table(
            {"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())}
        )

    return compared.groupBy("family", "band", "pair").applyInArrow(compare, "a long, b long")


def near_duplicates(
    docs: DataFrame,
    similarity: float = 0.8,
    words: int = 5,
    key: str = "doc_id",
    text: str = "text",
    exact: bool = False,
) -> DataFrame:
    """``(key, n_shingles, component_id, kept)`` for every row of ``docs``.

    Two documents are linked when the shared part of their sets of word runs
    is at least ``similarity`` (0.8 or more) of all runs in either. The
    component is the smallest key that links reach; that document is the one
    to keep. Texts without words (null, empty, blank) and rows with a null key
    are linked with nothing and kept. Repeated rows come back as often as they
    occur, with the same result.

    A link at the threshold is missed with a chance of ``MISSED``, or never if
    ``exact`` is set, which takes longer.
    """
    rows = docs.select(F.col(key).cast("long").alias("id"), set_summary(F.col(text), words).alias("s"))
    signed = stored(rows.select("id", "s.*"), "signatures")
    sets = signed.where("id IS NOT NULL AND key IS NOT NULL")
    groups = sets.groupBy("key").agg(
        F.min("id").alias("id"), *[F.first(c).alias(c) for c in ("size", "signature", "coordinates")]
    )
    representatives = stored(groups, "representatives")
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    if exact:
        chosen = texts.join(representatives.select("id"), "id", "left_semi").dropDuplicates(["id"])
        runs = chosen.select("id", run_list(F.col("text"), words).alias("runs"))
        met = exact_families(stored(runs.withColumn("size", F.size("runs").cast("long")), "runs"), similarity)
    else:
        met = families(representatives, similarity)
    family = stored(met.join(representatives.select("id", "coordinates"), "id"), "families")
    members = (
        # Families grow with the corpus, so they are never broadcast.
        texts.join(family.hint("merge"), "id")
        .dropDuplicates(["id"])
        .withColumn("runs", full_set(F.col("text"), words))
        .withColumn("size", (F.length("runs") / 8).cast("long"))
        .drop("text")
    )
    matches = 0 if exact else needed_matches(similarity)
    found = connected_components(links(stored(members, "members"), similarity, matches))
    component = representatives.select("key", F.col("id").alias("node")).join(found, "node", "left")
    smallest = component.select("key", F.coalesce("component", "node").alias("component"))
    return (
        signed.join(smallest, "key", "left")
        .withColumn("component_id", F.when(F.col("id").isNotNull(), F.coalesce("component", "id")))
        .select(
            F.col("id").alias(key),
            F.col("size").alias("n_shingles"),
            "component_id",
            F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"),
        )
    )
