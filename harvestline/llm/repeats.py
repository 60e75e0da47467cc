"""Removal of passages that occur more than once anywhere in a corpus.

A byte goes when it lies in a string of ``length`` bytes that also starts
somewhere else. Strings are found in three steps:

1. Every window of ``length`` bytes is assigned to its anchor, the slice of
   ``ANCHOR`` bytes with the smallest hash in it. Equal windows have equal
   anchors, so windows only need comparing under a shared anchor. Successive
   windows with one anchor form a zone.
2. Zones whose whole text occurs twice are repeated throughout. What remains
   are the edges of repeats: zones that share an anchor but differ.
3. The texts of those zones go through an enhanced suffix array. A stack scan
   of its common-prefix intervals yields each maximal repeat with all its
   occurrences. Anchors that very many different zones share, such as the edge
   of a notice on every page, are counted window by window instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestline.config import sized_broadcast
from harvestline.llm.columns import keeps_columns
from harvestline.llm.hashing import SliceHashes, window_minima
from harvestline.llm.storage import stored

ANCHOR = 200
# Windows handled at a time; positions in a stride fit the low bits of a hash.
STRIDE = 1 << 23
POSITION_BITS = np.uint64((1 << 24) - 1)
# Zones under one anchor from which windows are counted by hash, and zones that
# one suffix array takes.
MANY_ZONES = 500
ARRAY_ZONES = 1000


def zones(text: bytes, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(anchor hash, hash of the zone's text, first window, number of windows)."""
    for base in range(0, len(text) - length + 1, STRIDE):
        part = np.frombuffer(text, np.uint8)[base : base + STRIDE + length - 1]
        hashes = SliceHashes(part)
        anchors = hashes.windows(min(ANCHOR, length))
        keys = (anchors & ~POSITION_BITS) | np.arange(len(anchors), dtype=np.uint64)
        chosen = (window_minima(keys, len(anchors) - len(part) + length) & POSITION_BITS).astype(np.int64)
        starts = np.flatnonzero(np.r_[True, chosen[1:] != chosen[:-1]])
        ends = np.r_[starts[1:], len(chosen)]
        yield anchors[chosen[starts]], hashes.of(starts, ends + length - 1), starts + base, ends - starts


def _zones_of(text: Column, length: int) -> Column:
    fields = [("anchor", pa.int64()), ("content", pa.int64()), ("start", pa.int32()), ("windows", pa.int32())]

    @F.arrow_udf("array<struct<anchor:long,content:long,start:int,windows:int>>")
    def split(texts: pa.Array) -> pa.Array:
        parts, counts = [], [0]
        for value in texts:
            found = list(zones((value.as_py() or "").encode(), length))
            parts += found
            counts.append(sum(len(z[0]) for z in found))
        columns = [
            np.concatenate([np.empty(0, np.int64), *[p[i].view(np.int64) for p in parts]])
            for i in range(4)
        ]
        rows = pa.StructArray.from_arrays(
            [pa.array(c).cast(kind) for c, (_, kind) in zip(columns, fields)], [n for n, _ in fields]
        )
        return pa.ListArray.from_arrays(pa.array(np.cumsum(counts), pa.int32()), rows)

    return split(text)


def _common_prefix(a: bytes, b: bytes) -> int:
    """Length of the common prefix, by halving."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def _suffix_runs(texts: list[bytes], length: int) -> Iterator[list[tuple[int, int]]]:
    """The suffix array's runs of two or more suffixes that share ``length`` bytes.

    Suffixes are (text number, start). Those whose first ``length`` bytes have a
    hash of their own are left out before sorting.
    """
    hashes = [SliceHashes(np.frombuffer(t, np.uint8)).windows(length) for t in texts]
    _, place, count = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
    again = count[place] > 1
    owners = np.repeat(np.arange(len(texts)), [len(h) for h in hashes])
    starts = np.concatenate([np.arange(len(h)) for h in hashes])
    array = sorted(
        zip(owners[again].tolist(), starts[again].tolist()), key=lambda at: texts[at[0]][at[1] :]
    )
    first = 0
    for i in range(1, len(array) + 1):
        if i < len(array):
            (t, s), (u, v) = array[first], array[i]
            if texts[t][s : s + length] == texts[u][v : v + length]:
                continue
        if i - first > 1:
            yield array[first:i]
        first = i


def _intervals(texts: list[bytes], run: list[tuple[int, int]]) -> Iterator[tuple[int, int, int]]:
    """Common-prefix intervals ``(prefix, first, last + 1)`` of a run, inner ones first.

    An interval whose suffixes all follow the same byte is left out: the repeat
    that begins one byte earlier has the same occurrences.
    """
    before = [texts[t][s - 1 : s] if s else None for t, s in run]
    # How often the byte before a suffix has differed from its neighbour's so far.
    changes = [0]
    for x, y in zip(before, before[1:]):
        changes.append(changes[-1] + (x != y or x is None))
    stack: list[tuple[int, int]] = []
    for i in range(1, len(run) + 1):
        common = -1
        if i < len(run):
            (t, s), (u, v) = run[i - 1], run[i]
            common = _common_prefix(texts[t][s:], texts[u][v:])
        left = i - 1
        while stack and stack[-1][0] > common:
            prefix, left = stack.pop()
            if changes[i - 1] > changes[left]:
                yield prefix, left, i
        if common >= 0 and (not stack or stack[-1][0] < common):
            stack.append((common, left))


def maximal_repeats(texts: list[bytes], length: int) -> Iterator[tuple[int, list[tuple[int, int]]]]:
    """Every maximal repeat of at least ``length`` bytes among ``texts``.

    Yields its length and all occurrences as (text number, start).
    """
    for run in _suffix_runs(texts, length):
        for prefix, first, end in _intervals(texts, run):
            yield prefix, run[first:end]


def longest_repeats(texts: list[bytes], length: int) -> Iterator[tuple[int, int, int]]:
    """(text number, start, length) of the longest maximal repeat at each place.

    Inner intervals come first, so a place is passed over once it is taken.
    """
    for run in _suffix_runs(texts, length):
        free = list(range(len(run) + 1))
        for prefix, first, end in _intervals(texts, run):
            i = first
            while i < end:
                if free[i] == i:
                    yield *run[i], prefix
                    free[i] = end
                    i += 1
                else:
                    i = free[i]


def _repeats_in_arrays(edges: DataFrame, length: int) -> DataFrame:
    buckets = F.lit(max(1, -(-edges.count() // ARRAY_ZONES)))

    def scan(table: pa.Table) -> pa.Table:
        found = list(longest_repeats(table["text"].to_pylist(), length))
        places, starts, lengths = np.array(found, np.int64).reshape(-1, 3).T
        starts = table["start"].to_numpy()[places] + starts
        return pa.table(
            {
                "row": table["row"].take(pa.array(places)),
                "start": pa.array(starts, pa.int64()),
                "end": pa.array(starts + lengths, pa.int64()),
            }
        )

    return (
        edges.withColumn("bucket", F.pmod("anchor", buckets))
        .groupBy("bucket")
        .applyInArrow(scan, "row long, start long, end long")
    )


def _repeats_by_count(edges: DataFrame, length: int) -> DataFrame:
    windows = edges.select(
        "row",
        F.posexplode(
            F.transform(
                F.sequence(F.lit(1), F.length("text") - (length - 1)),
                lambda i: F.md5(F.substring(F.col("text"), i, F.lit(length))),
            )
        ).alias("at", "window"),
        "start",
    ).select("row", (F.col("start") + F.col("at")).cast("long").alias("start"), F.unhex("window").alias("window"))
    repeated = windows.groupBy("window").count().where("count > 1")
    return windows.join(repeated, "window", "left_semi").select(
        "row", "start", (F.col("start") + length).alias("end")
    )


def repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """``(row, start, end)``: byte ranges of ``texts(row, text)`` that occur twice.

    Ranges may overlap; together they cover exactly the repeated strings.
    """
    zoned = stored(
        texts.select("row", F.explode(_zones_of(F.col("text"), length)).alias("z")).select("row", "z.*"),
        "zones",
    )
    anchors = (
        zoned.groupBy("anchor")
        .agg(F.count("*").alias("n"), (F.min("content") != F.max("content")).alias("differ"))
        .where("n > 1")
        .drop("n")
    )
    shared = stored(zoned.join(anchors, "anchor"), "shared")
    kinds = stored(
        shared.where("differ")
        .groupBy("anchor", "content")
        .agg(F.count("*").alias("copies"), F.min(F.struct("row", "start", "windows")).alias("one")),
        "kinds",
    )
    copied = kinds.where("copies > 1").select("anchor", "content")
    whole = shared.where("NOT differ").drop("differ").unionByName(
        shared.where("differ").drop("differ").join(copied, ["anchor", "content"], "left_semi")
    )
    crowded = kinds.groupBy("anchor").agg((F.count("*") > MANY_ZONES).alias("crowded"))
    wanted = (
        kinds.join(crowded, "anchor")
        .groupBy("one.row")
        .agg(F.collect_list(F.struct("anchor", "crowded", "one.start", "one.windows")).alias("zones"))
    )
    edges = stored(
        texts.join(sized_broadcast(stored(wanted, "wanted")), "row")
        .select("row", F.col("text").cast("binary").alias("bytes"), F.explode("zones").alias("z"))
        .select(
            "row",
            "z.anchor",
            "z.crowded",
            "z.start",
            F.substring("bytes", F.col("z.start") + 1, F.col("z.windows") + (length - 1)).alias("text"),
        ),
        "edges",
    )
    return (
        whole.select(
            "row",
            F.col("start").cast("long").alias("start"),
            (F.col("start") + F.col("windows") + (length - 1)).cast("long").alias("end"),
        )
        .unionByName(_repeats_in_arrays(edges.where("NOT crowded"), length))
        .unionByName(_repeats_by_count(edges.where("crowded"), length))
    )


def _without(text: Column, spans: Column) -> Column:
    """``struct<kept, n_removed, n_spans>``: the text's bytes outside ``spans``."""

    @F.arrow_udf("kept binary, n_removed long, n_spans long")
    def cut(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        kept, removed, runs = [], [], []
        for value, own in zip(texts, ranges):
            data = (value.as_py() or "").encode()
            depth = np.zeros(len(data) + 1, np.int64)
            if own.is_valid:
                fields = own.values.flatten()
                np.add.at(depth, fields[0].to_numpy(), 1)
                np.add.at(depth, fields[1].to_numpy(), -1)
            gone = np.cumsum(depth)[:-1] > 0
            kept.append(np.frombuffer(data, np.uint8)[~gone].tobytes())
            removed.append(int(gone.sum()))
            runs.append(int((gone & ~np.r_[False, gone[:-1]]).sum()) if len(gone) else 0)
        return pa.StructArray.from_arrays(
            [pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64())],
            ["kept", "n_removed", "n_spans"],
        )

    return cut.asNondeterministic()(text, spans)


@keeps_columns
def remove_repeats(
    docs: DataFrame, length: int = 400, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Add ``kept`` (binary), ``n_removed`` and ``n_spans`` to every row.

    ``kept`` holds the UTF-8 bytes of ``text`` without the repeated ones, which
    may cut a character; ``n_spans`` counts the removed runs. All strings are
    judged on the input. A null text is empty. Rows are told apart by key and
    text, so a row that occurs twice is repeated text like any other. Columns
    of the three names are replaced.
    """
    names = [c for c in docs.columns if c not in ("kept", "n_removed", "n_spans")]
    rows = docs.select(*names, F.xxhash64(key, text).alias("_row"))
    spans = repeated_spans(rows.select(F.col("_row").alias("row"), F.col(text).alias("text")), length)
    cut = spans.groupBy(F.col("row").alias("_row")).agg(F.collect_set(F.struct("start", "end")).alias("_spans"))
    return (
        rows.join(cut, "_row", "left")
        .withColumn("_left", _without(F.col(text), F.col("_spans")))
        .select(*names, "_left.*")
    )
