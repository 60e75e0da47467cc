"""Compact document fingerprints by one-permutation MinHash.

Every shingle is hashed once. The top bits of the hash choose one of 128 bins
and each bin keeps its smallest hash. An empty bin borrows from the filled bin
that a second hash ranks first for it, so that equal sets always borrow alike.
Four low bits of every bin are stored, sixteen bins to a long, and comparisons
correct for bins that agree by chance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harvestline.llm.columns import let

BINS = 128
BIN_BITS = 7
STORED_BITS = 4
PER_LONG = 64 // STORED_BITS
SHINGLE_WORDS = 5
CHANCE = 1 / 2**STORED_BITS


def _bin(value: Column) -> Column:
    return F.shiftrightunsigned(value, 64 - BIN_BITS).cast("int")


def _shingle_hashes(text: Column, words: int) -> Column:
    """Sorted hashes of all runs of ``words`` words; a shorter text is one run."""

    def hashes(parts: Column) -> Column:
        last = F.greatest(F.size(parts) - words, F.lit(0))
        return F.transform(
            F.sequence(F.lit(0), last),
            lambda i: F.xxhash64(*[F.get(parts, i + k) for k in range(words)]),
        )

    return F.sort_array(let(F.split(F.btrim(text, F.lit(" \t\n\x0b\f\r")), "[ \t\n\x0b\f\r]+"), hashes))


def _fill_bins(filled: Column) -> Column:
    """One value for each bin, given the smallest hash of every filled bin."""

    def value(bins: Column, i: Column) -> Column:
        own = F.array_position(bins, i)
        borrowed = F.array_min(
            F.transform(filled, lambda x: F.struct(F.xxhash64(i, _bin(x)), x.alias("x")))
        )["x"]
        return F.when(own > 0, F.get(filled, own.cast("int") - 1)).otherwise(borrowed)

    return let(
        F.transform(filled, _bin),
        lambda bins: F.transform(
            F.sequence(F.lit(0), F.lit(BINS - 1)), lambda i: value(bins, i)
        ),
    )


def _pack(values: Column) -> Column:
    """The low bits of all bins as an array of longs."""
    return F.transform(
        F.sequence(F.lit(0), F.lit(BINS // PER_LONG - 1)),
        lambda c: F.aggregate(
            F.slice(values, c * PER_LONG + 1, F.lit(PER_LONG)),
            F.lit(0).cast("long"),
            lambda a, v: F.shiftleft(a, STORED_BITS).bitwiseOR(v.bitwiseAND(2**STORED_BITS - 1)),
        ),
    )


def fingerprint(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """Fingerprint (``array<long>``) of the set of word runs in ``text``.

    Texts with the same runs of words share it. Null counts as the empty text,
    whose only run is the empty one.
    """
    smallest = let(
        _shingle_hashes(F.coalesce(text, F.lit("")), words),
        lambda h: F.filter(h, lambda x, i: (i == 0) | (_bin(x) != _bin(F.get(h, i - 1)))),
    )
    return let(let(smallest, _fill_bins), _pack)


def as_hex(fp: Column) -> Column:
    """A fingerprint as text, one hexadecimal digit for each bin."""
    return F.lower(F.array_join(F.transform(fp, lambda x: F.lpad(F.hex(x), 16, "0")), ""))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common word runs, 0 to 1, corrected for chance."""

    def differing(x: Column) -> Column:
        pairs = x.bitwiseOR(F.shiftrightunsigned(x, 1))
        return F.bit_count(
            pairs.bitwiseOR(F.shiftrightunsigned(pairs, 2)).bitwiseAND(0x1111111111111111)
        )

    different = F.aggregate(
        F.zip_with(a, b, lambda x, y: let(x.bitwiseXOR(y), differing)),
        F.lit(0),
        lambda total, n: total + n,
    )
    return F.greatest(F.lit(0.0), 1 - different / BINS / (1 - CHANCE))


def with_next(docs: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Add ``next``: a struct of ``columns`` of the row with the next ``key``.

    The row after the last is the first. Null keys come first, and rows with
    equal keys follow each other by content. Rows are dealt into key ranges of
    similar size; the first rows of a range are also sent to the range before
    it, so no range waits for another and no single task sees all keys.
    """
    spark = docs.sparkSession
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = F.coalesce(F.col(key), F.lit(-(2**63)))
    cuts = docs.agg(
        F.min(order), F.percentile_approx(order, [i / ranges for i in range(1, ranges)], 100 * ranges)
    ).first()
    starts = sorted({cuts[0], *(cuts[1] or [])} - {None}) or [0]
    held = F.array(*map(F.lit, starts))
    own = F.size(F.filter(held, lambda s: s <= order)) - 1
    before = F.pmod(own - 1, F.lit(len(starts)))
    places = F.when(
        F.array_contains(held, order),
        F.array(
            F.struct(own.alias("range"), F.lit(False).alias("guest")),
            F.struct(before.alias("range"), F.lit(True).alias("guest")),
        ),
    ).otherwise(F.array(F.struct(own.alias("range"), F.lit(False).alias("guest"))))
    names = [c for c in docs.columns if c != "next"]
    dealt = docs.select(*names, F.explode(places).alias("_at"))
    in_range = Window.partitionBy("_at.range").orderBy("_at.guest", key, *columns)
    return (
        dealt.withColumn("next", F.lead(F.struct(*columns)).over(in_range))
        .where(~F.col("_at.guest"))
        .select(*names, "next")
    )


def with_fingerprints(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``fingerprint`` to every row, replacing a column of that name."""
    return docs.withColumn("fingerprint", fingerprint(F.col(text)))
