"""Interleaving of sources so that every prefix of a corpus keeps target weights.

Each source is cut into blocks of documents. A source with weight ``w`` (its
share of all slots) releases block ``k`` at slot ``floor(k / w)`` and wants it
placed before slot ``ceil((k + 1) / w)``. Filling every slot with the released
block of the earliest deadline keeps each source within one block of its exact
share at all times, as long as it has blocks left.

Long runs are planned in stretches, side by side. How many blocks each source
has placed where two stretches meet is found by filling the stretch before from
a state that can be stated directly; both sides then keep to these numbers.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harvestline.config import sized_broadcast
from harvestline.llm.columns import keeps_columns, let
from harvestline.llm.storage import stored

BLOCK_DOCUMENTS = 64
# Weights are whole numbers of about this sum, so that slots are computed exactly.
PARTS = 1 << 32
# Fewest slots of a stretch that is planned by itself.
STRETCH = 1000
# Slots that are listed together before they join the others of their stretch.
LISTED = 256
NEVER = (1 << 63) - 1


def target_weights(docs: DataFrame, source: str, damping: float) -> DataFrame:
    """``(source, documents, weight)``: weight is the document count to the
    power ``damping``, so that 1 keeps the natural mix and 0 evens it out."""
    return (
        docs.groupBy(F.col(source).alias("_source"))
        .agg(F.count(F.lit(1)).alias("_documents"))
        .withColumn("_weight", F.pow(F.col("_documents").cast("double"), F.lit(damping)))
    )


def _div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def _due(parts: Column, whole: Column, i: Column, block: Column) -> Column:
    """The slot before which source ``i`` wants its ``block`` placed."""
    return _div((block + 1) * whole + parts[i] - 1, parts[i])


def _state_at(slot: Column, parts: Column, whole: Column) -> Column:
    """Blocks of each source that are placed before ``slot`` in some valid mix.

    All blocks that are due are placed, and so are as many of the next
    deadlines as there are slots left.
    """

    def with_next(placed: Column) -> Column:
        begun = F.filter(
            F.transform(
                placed,
                lambda k, i: F.when(k * whole < parts[i] * slot, F.struct(_due(parts, whole, i, k).alias("due"), i.alias("i"))),
            ),
            lambda x: x.isNotNull(),
        )
        left = slot - F.aggregate(placed, F.lit(0).cast("long"), lambda a, k: a + k)
        return let(
            F.get(F.sort_array(begun), (left - 1).cast("int")),
            lambda last: F.transform(
                placed,
                lambda k, i: k
                + F.when(
                    (k * whole < parts[i] * slot)
                    & (F.struct(_due(parts, whole, i, k).alias("due"), i.alias("i")) <= last),
                    1,
                ).otherwise(0),
            ),
        )

    return let(F.transform(parts, lambda q: _div(q * slot, whole)), with_next)


def _filled(
    placed: Column, goal: Column | None, first: Column, end: Column, parts: Column, whole: Column
) -> Column:
    """``struct<next, slots>`` after the slots from ``first`` to before ``end``.

    ``placed`` holds the blocks that each source has placed before, ``next``
    the block that follows for each, and ``slots`` the block of each slot.
    No source goes beyond its number in ``goal``.
    """

    def job(i: Column, k: Column) -> Column:
        release = _div(k * whole, parts[i])
        if goal is not None:
            release = F.when(k < goal[i], release).otherwise(F.lit(NEVER))
        return F.struct(
            _due(parts, whole, i, k).alias("due"), i.alias("i"), k.alias("k"), release.alias("release")
        )

    def fill(state: Column, slot: Column) -> Column:
        return let(
            F.array_min(F.filter(state["next"], lambda x: x["release"] <= slot)),
            lambda chosen: F.struct(
                F.transform(
                    state["next"],
                    lambda x: F.when(x["i"] == chosen["i"], job(x["i"], x["k"] + 1)).otherwise(x),
                ).alias("next"),
                F.concat(state["slots"], F.array(F.struct(chosen["i"].alias("i"), chosen["k"].alias("k")))).alias("slots"),
            ),
        )

    def fill_some(state: Column, start: Column) -> Column:
        none = F.array().cast("array<struct<i:int,k:bigint>>")
        return let(
            F.aggregate(
                F.sequence(start, F.least(start + LISTED, end) - 1),
                F.struct(state["next"].alias("next"), none.alias("slots")),
                fill,
            ),
            lambda some: F.struct(
                some["next"].alias("next"), F.concat(state["slots"], F.array(some["slots"])).alias("slots")
            ),
        )

    begin = F.struct(
        F.transform(placed, lambda k, i: job(i, k)).alias("next"),
        F.array().cast("array<array<struct<i:int,k:bigint>>>").alias("slots"),
    )
    return F.aggregate(F.sequence(first, end - 1, F.lit(LISTED).cast("long")), begin, fill_some)


def schedule(weights: DataFrame) -> DataFrame:
    """``(_source, _block, _slot)``: the slot of every block of every source.

    ``weights`` has ``_source``, a positive ``_weight`` and ``_blocks``. Slots
    of sources that have run out stay empty.
    """
    total = F.aggregate("_all", F.lit(0.0), lambda a, x: a + x["_weight"])
    listed = (
        weights.agg(F.sort_array(F.collect_list(F.struct("_source", "_weight", "_blocks"))).alias("_all"))
        .where(F.size("_all") > 0)
        .withColumn("_total", total)
        .withColumn(
            "_parts",
            F.transform("_all", lambda x: F.greatest(F.round(x["_weight"] / F.col("_total") * PARTS), F.lit(1)).cast("long")),
        )
        .withColumn("_whole", F.aggregate("_parts", F.lit(0).cast("long"), lambda a, q: a + q))
    )
    parts, whole = F.col("_parts"), F.col("_whole")
    ends = F.transform("_all", lambda x, i: _due(parts, whole, i, x["_blocks"] - 1))
    # Every source has a block in each stretch, so none is ahead of the next one.
    length = F.greatest(_div(whole, F.array_min(parts)) + 1, F.lit(STRETCH))
    stretches = (
        listed.withColumn("_end", F.array_max(ends))
        .withColumn("_length", F.least(length, F.col("_end")))
        .select("_all", "_parts", "_whole", "_length", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_end") - 1, F.col("_length"))).alias("_first"))
        .repartition(weights.sparkSession.sparkContext.defaultParallelism, "_first")
    )
    first, length = F.col("_first"), F.col("_length")

    def placed_after(start: Column) -> Column:
        state = let(
            _state_at(start, parts, whole),
            lambda placed: _filled(placed, None, start, start + length, parts, whole),
        )
        return F.transform(state["next"], lambda x: x["k"])

    before = F.when(first == 0, F.transform(parts, lambda _: F.lit(0).cast("long"))).otherwise(placed_after(first - length))
    slots = let(
        F.struct(before.alias("before"), placed_after(first).alias("after")),
        lambda s: _filled(s["before"], s["after"], first, first + length, parts, whole)["slots"],
    )
    return (
        stretches.select("_all", "_first", F.posexplode(F.flatten(slots)).alias("_at", "_one"))
        .withColumn("_of", F.col("_all")[F.col("_one.i")])
        .where("_one.k < _of._blocks")
        .select("_of._source", F.col("_one.k").alias("_block"), (F.col("_first") + F.col("_at")).alias("_slot"))
    )


def _place(key: str) -> Column:
    """Where a row stands in the shuffled order of its source, from 0 to 2**63."""
    return F.shiftrightunsigned(F.xxhash64(key), 1)


def _cell(place: Column, blocks: Column) -> Column:
    """One of at least as many equal parts of all places as there are ``blocks``."""
    bits = F.ceil(F.log2(blocks.cast("double"))).cast("int")
    return F.call_function("shiftright", place, F.lit(63) - bits)


def block_ranges(docs: DataFrame, source: str, key: str, block_documents: int) -> DataFrame:
    """``(_source, _block, _from, _until)``: the places that each block holds.

    Only the places are sorted, over all tasks. Each task counts its rows of each
    source, and the counts of the tasks before it give the number of its first
    one, so a source may fill many tasks.
    """
    order = ("_source", "_at")
    rows = docs.select(F.col(source).alias("_source"), _place(key).alias("_at")).repartitionByRange(*order, F.rand(1))
    rows = stored(rows.sortWithinPartitions(*order).withColumn("_row", F.monotonically_increasing_id()), "places")
    task = F.shiftright("_row", 33)
    before = Window.partitionBy("_name").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    shift = (
        rows.groupBy(F.col("_source").alias("_name"), task.alias("_task"))
        .agg(F.min("_row").alias("_first"), F.count("*").alias("_rows"))
        .select("_name", "_task", (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first")).alias("_shift"))
    )
    numbered = rows.join(
        sized_broadcast(shift), F.col("_source").eqNullSafe(F.col("_name")) & (task == F.col("_task"))
    ).select(*order, (F.col("_row") + F.col("_shift")).alias("_number"))
    firsts = numbered.groupBy(*order).agg(F.min("_number").alias("_number"))
    return firsts.groupBy("_source", _div(F.col("_number"), F.lit(block_documents)).alias("_block")).agg(
        F.min("_at").alias("_from"), F.max("_at").alias("_until")
    )


@keeps_columns
def mix_sources(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    damping: float = 0.5,
    block_documents: int = BLOCK_DOCUMENTS,
    source: str = "source",
    key: str = "doc_id",
) -> DataFrame:
    """Give every row its place in the mix: ``mix_slot``, with ``mix_block``.

    Reading the rows by ``mix_slot`` takes each source at its weight until it
    runs out, after which the others keep their proportions. ``weights`` maps
    sources to weights; without it (or for sources it lacks, at the smallest
    given weight) they follow the document counts, damped. Weights are positive.
    No row is dropped or repeated. The rows of a source are shuffled by a hash
    of ``key`` and dealt into blocks of exactly ``block_documents``, but for the
    last, so the same rows get the same places however they are stored; only rows
    with one key share a block in any number. A null source is one more source;
    existing columns of the two names are replaced.
    """
    if weights and min(weights.values()) <= 0:
        raise ValueError("weights of sources must be positive")
    docs = docs.drop("mix_slot", "mix_block")
    found = target_weights(docs, source, damping)
    if weights:
        given = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair])
        found = found.withColumn(
            "_weight",
            F.coalesce(given[F.coalesce("_source", F.lit(""))], F.lit(min(weights.values()))),
        )
    found = stored(found.withColumn("_blocks", F.ceil(F.col("_documents") / block_documents)), "sources")
    ranges = block_ranges(docs, source, key, block_documents).withColumnRenamed("_source", "_name")
    sizes = sized_broadcast(found.select(F.col("_source").alias("_own"), F.col("_blocks").alias("_all")))
    plan = (
        schedule(found)
        .withColumnRenamed("_block", "_nth")
        .join(ranges, F.col("_source").eqNullSafe(F.col("_name")) & (F.col("_nth") == F.col("_block")))
        .join(sizes, F.col("_source").eqNullSafe(F.col("_own")))
        .select(
            "_source", "_block", "_slot", "_from", "_until",
            F.explode(F.sequence(_cell(F.col("_from"), F.col("_all")), _cell(F.col("_until"), F.col("_all")))).alias("_part"),
        )
    )
    dealt = docs.join(sizes, docs[source].eqNullSafe(F.col("_own"))).withColumn("_at", _place(key))
    placed = (
        F.col("_own").eqNullSafe(F.col("_source"))
        & (_cell(F.col("_at"), F.col("_all")) == F.col("_part"))
        & F.col("_at").between(F.col("_from"), F.col("_until"))
    )
    return dealt.join(sized_broadcast(stored(plan, "mix")), placed).select(
        *docs.columns, F.col("_slot").alias("mix_slot"), F.col("_block").alias("mix_block")
    )


def written_in_mix_order(mixed: DataFrame) -> DataFrame:
    """The rows of ``mix_sources``, laid out so that files follow the mix."""
    return mixed.repartitionByRange("mix_slot", F.xxhash64("mix_slot", "mix_block")).sortWithinPartitions("mix_slot")
