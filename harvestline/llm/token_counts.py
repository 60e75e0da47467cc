"""Token counts of whole texts, for length limits and token budgets."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestline.llm.tokenizers import byte_bpe, is_stable_cut

# Bytes handed to the tokenizer at a time, and the length from which a text is
# cut into pieces. Both bound a worker's memory, not the text that is counted.
BATCH_BYTES = 1 << 20
PIECE_CHARS = 1 << 16


def pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """Cut a long text at places where no token can span the cut.

    A piece grows beyond ``size`` when no such place is near.
    """
    start = 0
    while len(text) - start > size:
        cut = start + size
        while cut < len(text) and not is_stable_cut(text, cut):
            cut += 1
        yield text[start:cut]
        start = cut
    if start < len(text):
        yield text[start:]


def _batches(texts: pa.Array) -> Iterator[tuple[list[int], list[str]]]:
    """(row numbers, pieces) of about BATCH_BYTES each."""
    rows, held, size = [], [], 0
    for row, value in enumerate(texts):
        for piece in pieces(value.as_py() or ""):
            rows.append(row)
            held.append(piece)
            size += len(piece.encode())
            if size >= BATCH_BYTES:
                yield rows, held
                rows, held, size = [], [], 0
    if held:
        yield rows, held


def token_count(text: Column, vocabulary: str) -> Column:
    """Number of tokens of ``text``; null counts as the empty text.

    Strings of special tokens inside a text count as that one token, and no
    begin or end tokens are added. Only the counts return to the JVM.
    """

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        encoding = byte_bpe(vocabulary)
        totals = [0] * len(texts)
        for rows, held in _batches(texts):
            found = encoding.encode_batch(held, num_threads=1, allowed_special="all")
            for row, ids in zip(rows, found):
                totals[row] += len(ids)
        return pa.array(totals, pa.int64())

    return count(text)


def with_token_counts(
    docs: DataFrame, vocabulary: str, limit: int = 512, text: str = "text"
) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` to every row of ``docs``.

    Rows are independent, so repeated rows, null ids and empty tables need no
    care. Columns of these three names are replaced.
    """
    return (
        docs.withColumn("n_bytes", F.coalesce(F.octet_length(text), F.lit(0)).cast("long"))
        .withColumn("n_tokens", token_count(F.col(text), vocabulary))
        .withColumn("over_limit", F.col("n_tokens") > limit)
    )
