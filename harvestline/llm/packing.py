"""Packing of documents into training sequences by powers of two.

A document of n tokens is cut into pieces whose lengths are the powers of two
that make up n, the longest first; none is longer than a sequence. Every piece
is a sequence of its own, so no sequence holds text of two documents, and none
needs padding when batches are drawn from sequences of one length.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harvestline.config import sized_broadcast
from harvestline.llm.storage import stored
from harvestline.llm.tokenizers import word_encoder

# Tokens that a task hands on at a time.
BATCH_TOKENS = 1 << 20
PIECES = "id long, start long, ids array<int>, length int, ids_crc32 long, doc_tokens long, task int, nth long"


def piece_lengths(tokens: int, longest: int) -> Iterator[int]:
    """Powers of two that add up to ``tokens``, none above ``longest``."""
    while tokens:
        length = min(longest, 1 << (tokens.bit_length() - 1))
        yield length
        tokens -= length


def pack_documents(
    docs: DataFrame,
    vocabulary: str,
    end_token: int = 2,
    longest: int = 4096,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """One row for each piece of each document, and for each sequence.

    ``start`` counts the document's tokens before the piece, ``token_ids`` are
    its ``length`` tokens and ``ids_crc32`` their checksum (as little-endian
    32-bit numbers); ``doc_tokens`` is the length of the document, with the
    ``end_token`` that closes it. ``sequence_id`` runs from 0 without gaps,
    longest sequences first, so that sequences of one length lie together.
    ``longest`` is a power of two. A null or empty text holds the end token
    alone. Repeated rows are packed as often as they occur.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("the longest sequence must be a power of two")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = word_encoder(vocabulary), TaskContext.get().partitionId()
        end, seen = np.array([end_token], "<u4").tobytes(), Counter()
        rows, parts, held = [], [], 0

        def batch() -> pa.RecordBatch:
            ids = pa.array(np.frombuffer(b"".join(parts), "<i4"))
            columns = list(zip(*rows))
            ends = np.cumsum([0, *columns[2]], dtype=np.int32)
            columns.insert(2, pa.ListArray.from_arrays(pa.array(ends), ids))
            names = ["id", "start", "ids", "length", "ids_crc32", "doc_tokens", "task", "nth"]
            kinds = [pa.int64(), pa.int64(), None, pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
            return pa.record_batch([c if k is None else pa.array(c, k) for c, k in zip(columns, kinds)], names)

        for given in batches:
            for own, data in zip(given["id"].to_pylist(), encoder.encode(given["text"])):
                data += end
                total, start = len(data) // 4, 0
                for length in piece_lengths(total, longest):
                    piece = data[4 * start : 4 * (start + length)]
                    rows.append((own, start, length, zlib.crc32(piece), total, task, seen[length]))
                    parts.append(piece)
                    seen[length] += 1
                    start += length
                    held += length
                    if held >= BATCH_TOKENS:
                        yield batch()
                        rows, parts, held = [], [], 0
        if rows:
            yield batch()

    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    pieces = stored(texts.mapInArrow(cut, PIECES), "pieces")
    counts = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each power of two.
    sums, base, total = counts.groupBy("length").agg(F.sum("n").alias("n")).collect(), [], 0
    for row in sorted(sums, reverse=True):
        base += [F.lit(row["length"]), F.lit(total).cast("long")]
        total += row["n"]
    first = counts.select(
        "length",
        "task",
        (F.coalesce(F.sum("n").over(before), F.lit(0)) + F.create_map(base).cast("map<int,bigint>")[F.col("length")]).alias("first"),
    )
    return pieces.join(sized_broadcast(first), ["length", "task"]).select(
        F.col("id").alias(key),
        "start",
        F.col("length").cast("long").alias("length"),
        F.col("ids").alias("token_ids"),
        "ids_crc32",
        "doc_tokens",
        (F.col("first") + F.col("nth")).alias("sequence_id"),
    )
