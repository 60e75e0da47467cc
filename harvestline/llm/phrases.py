"""Phrases whose words occur together more often than chance would have them.

Phrases are counted in a trie of word numbers, which is as deep as the longest
phrase and is built level by level. A task whose trie is full writes it out,
subtree after subtree, as runs of phrases with their counts. The runs are then
merged by ranges of the alphabet: a range holds phrases that begin alike, and a
frequent beginning is spread over several.

A phrase is never more frequent than its parts. Words are counted first, then
pairs of frequent words, then longer phrases made of frequent pairs.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harvestline.config import sized_broadcast
from harvestline.llm.storage import stored

# Words that go through one trie.
BLOCK = 1 << 21
# Bits of a filter for each phrase in it, and at most. Phrases that pass by
# mistake are counted in vain, so a full filter costs time but changes nothing.
BITS_EACH, MOST_BITS = 16, 1 << 30
# Bits in one row of Spark's bitmap functions.
BITMAP = 1 << 15

_to_lower = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_breaks = re.compile(rb"[.,;:!?\n-\r]+")


def _phrase_key(lang: Column, phrase: Column) -> Column:
    return F.crc32(F.concat_ws("\n", lang, phrase))


class PhraseFilter:
    """A set of phrases that may hold others by mistake, of bounded size."""

    def __init__(self, phrases: DataFrame) -> None:
        n = phrases.count()
        self._mask = min(MOST_BITS, max(BITMAP, 1 << (BITS_EACH * n).bit_length())) - 1
        place = _phrase_key(F.col("lang"), F.col("phrase")).bitwiseAND(F.lit(self._mask)) + 1
        found = phrases.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")
        )
        self._bits = np.zeros((self._mask + 1) // 8, np.uint8)
        size = BITMAP // 8
        for row in found.toLocalIterator():
            self._bits[(row["part"] - 1) * size : row["part"] * size] = np.frombuffer(row["bits"], np.uint8)

    def holds(self, lang: pa.Array, phrase: pa.Array) -> np.ndarray:
        keys = pc.binary_join_element_wise(lang, phrase, "\n").cast("binary").to_pylist()
        place = np.fromiter(map(zlib.crc32, keys), np.int64, len(keys)) & self._mask
        return self._bits[place >> 3] >> (place & 7) & 1 == 1


class Numbers(dict):
    """A number for every word of one language, taken from a shared list."""

    def __init__(self, lang: bytes, words: list[tuple[bytes, bytes]]) -> None:
        self._lang, self._words = lang, words
        # A full stop stands for every break between phrases.
        self[b"."] = 0

    def __missing__(self, word: bytes) -> int:
        found = self[word] = len(self._words)
        self._words.append((self._lang, word))
        return found


def trie_levels(
    words: np.ndarray,
    starts: int,
    names: list[tuple[bytes, bytes]],
    shortest: int,
    longest: int,
    known: Sequence[PhraseFilter],
) -> Iterator[pa.RecordBatch]:
    """The phrases that begin at the first ``starts`` places of ``words``.

    Every level of the trie numbers its nodes by parent and next word, and so
    comes out sorted, one subtree after the other.
    """
    first_lang, first_text = (pa.array(x, pa.binary()).cast("string") for x in zip(*names))
    lang, text, width = first_lang, first_text, shortest - 1
    # The node of the phrase that begins at each place; 0 where there is none.
    nodes = last = words
    for size in range(1, longest + 1):
        if size > 1:
            n = max(0, len(words) - size + 1)
            following = last[size - min(size - 1, width) :][:n]
            places = np.flatnonzero((nodes[:n] > 0) & (following > 0))
            keys = nodes[places] << 32 | words[places + size - 1]
            found, node = np.unique(keys, return_inverse=True)
            above, word = pa.array(found >> 32), pa.array(found & 0xFFFFFFFF)
            none = pa.array([""])
            lang = pa.concat_arrays([none, lang.take(above)])
            text = pa.concat_arrays([none, pc.binary_join_element_wise(text.take(above), first_text.take(word), " ")])
            nodes = np.zeros(n, np.int64)
            nodes[places] = node + 1
        if size <= width:
            nodes = last = np.where(known[size - 1].holds(lang, text)[nodes], nodes, 0)
        if size >= shortest:
            counts = np.bincount(nodes[:starts], minlength=1)
            counts[0] = 0
            seen = np.flatnonzero(counts)
            chosen = pa.array(seen)
            yield pa.record_batch([lang.take(chosen), text.take(chosen), pa.array(counts[seen])], ["lang", "phrase", "n"])


def _counter(shortest: int, longest: int, known: Sequence[PhraseFilter]) -> Callable:
    """Runs of ``(lang, phrase, n)`` of the phrases in a task's texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names: list[tuple[bytes, bytes]] = [(b"", b"")]
        numbers: dict[bytes, Numbers] = {}
        held: list[np.ndarray] = []

        def spilled() -> Iterator[pa.RecordBatch]:
            words = np.concatenate([np.zeros(1, np.int64), *held])
            for start in range(0, len(words), BLOCK):
                yield from trie_levels(words[start : start + BLOCK + longest - 1], BLOCK, names, shortest, longest, known)
            del names[1:]
            numbers.clear()
            held.clear()

        size = 0
        for given in batches:
            for lang, text in zip(given["lang"], given["text"]):
                lang = lang.as_py().encode()
                if lang not in numbers:
                    numbers[lang] = Numbers(lang, names)
                words = _breaks.sub(b" . ", text.as_py().encode().translate(_to_lower) + b".").split()
                held.append(np.fromiter(map(numbers[lang].__getitem__, words), np.int64, len(words)))
                size += len(words)
                if size >= BLOCK:
                    yield from spilled()
                    size = 0
        yield from spilled()

    return count


def count_phrases(
    texts: DataFrame, shortest: int, longest: int, known: Sequence[PhraseFilter] = ()
) -> DataFrame:
    """``(lang, phrase, n)`` of all phrases of ``texts(lang, text)`` with
    ``shortest`` to ``longest`` words.

    ``known`` holds the words, pairs and so on that may be part of them, up to
    one word less than ``shortest``.
    """
    runs = texts.mapInArrow(_counter(shortest, longest, known), "lang string, phrase string, n long")
    merged = stored(runs, "runs", "zstd").repartitionByRange("lang", "phrase").groupBy("lang", "phrase")
    return merged.agg(F.sum("n").alias("n"))


def _scored(frequent: DataFrame, words: DataFrame) -> DataFrame:
    """Phrases with the counts of the two parts at their weakest cut."""
    split = F.split("phrase", " ")
    cuts = (
        frequent.where(F.size(split) > 1)
        .withColumn("cut", F.explode(F.sequence(F.lit(1), F.size(split) - 1)))
        .select(
            "lang",
            "phrase",
            F.col("n").alias("a"),
            "cut",
            F.array_join(F.slice(split, F.lit(1), F.col("cut")), " ").alias("left"),
            F.array_join(F.slice(split, F.col("cut") + 1, F.size(split)), " ").alias("right"),
        )
    )
    left = frequent.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    right = frequent.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r"))
    total = sized_broadcast(words.groupBy("lang").agg(F.sum("n").alias("n")))

    def exact(name: str) -> Column:
        return F.col(name).cast("decimal(19,0)")

    score = F.call_function("div", F.lit(1000) * exact("a") * exact("n"), exact("l") * exact("r"))
    return (
        cuts.join(left, ["lang", "left"])
        .join(right, ["lang", "right"])
        .join(total, "lang")
        .withColumn("score", score)
        .groupBy("lang", "phrase", "a", "n")
        .agg(F.min(F.struct("score", "cut", "l", "r")).alias("weakest"))
        .select("lang", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score")
    )


def collocations(
    docs: DataFrame,
    min_count: int = 100,
    longest: int = 5,
    absorbed: int = 100,
    lang: str = "lang",
    text: str = "text",
) -> DataFrame:
    """``(lang, phrase, a, l, r, n, score)`` of phrases of 2 to ``longest`` words.

    Words are parted by blanks and tabs, and compared with A-Z in lower case;
    no phrase goes beyond a line end or one of ``.,;:!?``. ``a`` is how often
    the phrase occurs, at least ``min_count`` times, overlaps included. Cut in
    two, its parts occur ``l`` and ``r`` times among ``n`` words of the language;
    ``score`` is ``1000 * a * n / (l * r)``, rounded down, at the cut
    where that is least (of equal ones, the first). A phrase is left out if one
    with one word more holds it at least ``absorbed`` percent of the time.
    A null language is ``und``; null or empty texts hold no words, and repeated
    rows count as often as they occur.
    """
    texts = docs.where(F.octet_length(text) > 0).select(
        F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).alias("text")
    )
    words = stored(count_phrases(texts, 1, 1), "words")
    enough = F.col("n") >= min_count
    levels, known = [words.where(enough)], []
    for shortest, last in ((2, 2), (3, longest)):
        if shortest <= last <= longest:
            known.append(PhraseFilter(levels[-1]))
            counted = count_phrases(texts, shortest, last, known)
            levels.append(stored(counted.where(enough), "phrases"))
    frequent = levels[0]
    for level in levels[1:]:
        frequent = frequent.unionByName(level)
    split = F.split("phrase", " ")
    inner = F.array(
        *[F.array_join(F.slice(split, F.lit(start), F.size(split) - 1), " ") for start in (1, 2)]
    )
    wider = (
        frequent.where(F.size(split) > 2)
        .select("lang", F.explode(inner).alias("phrase"), F.col("n").alias("within"))
        .groupBy("lang", "phrase")
        .agg(F.max("within").alias("within"))
    )
    return (
        _scored(frequent, words)
        .join(wider, ["lang", "phrase"], "left")
        .where(F.col("within").isNull() | (100 * F.col("within") < absorbed * F.col("a")))
        .drop("within")
    )


def best_collocations(found: DataFrame, best: int = 2000) -> DataFrame:
    """The ``best`` phrases of each language by score, with their ``rank``."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
