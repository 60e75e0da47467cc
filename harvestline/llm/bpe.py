"""Byte-level BPE encoding and decoding as a tree reduction.

A text is encoded in halves, down to leaves that the tokenizer takes at once.
Two neighbours are joined by encoding a window around their border again: the
window grows until it begins and ends at places where tokens outside cannot
change. Token lists thus form a monoid under joining, and decoding is plain
concatenation up the same tree.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestline.llm.tokenizers import byte_bpe, is_stable_cut

LEAF_CHARS = 1 << 14
FIRST_WINDOW = 32


def _stable_before(text: str, start: int, border: int) -> int:
    """The last stable cut in ``(start, border)``, or ``start``."""
    width = FIRST_WINDOW
    while True:
        low = max(start, border - width)
        for i in range(border - 1, low, -1):
            if is_stable_cut(text, i):
                return i
        if low == start:
            return start
        border, width = low + 1, width * 2


def _stable_after(text: str, border: int, end: int) -> int:
    """The first stable cut in ``(border, end)``, or ``end``."""
    for i in range(border + 1, end):
        if is_stable_cut(text, i):
            return i
    return end


def _tokens_spanning(ids: np.ndarray, n_bytes: int, encoding: tiktoken.Encoding) -> int:
    """How many leading tokens of ``ids`` make up exactly ``n_bytes``."""
    taken = spanned = 0
    while spanned < n_bytes:
        spanned += len(encoding.decode_single_token_bytes(int(ids[taken])))
        taken += 1
    return taken


def encode_tree(
    text: str, encoding: tiktoken.Encoding, leaf: int = LEAF_CHARS
) -> np.ndarray:
    """Token ids of ``text``, equal to encoding it at once."""

    def encode(start: int, end: int) -> np.ndarray:
        if end - start <= leaf:
            return np.asarray(encoding.encode_ordinary(text[start:end]), np.int32)
        border = (start + end) // 2
        left, right = encode(start, border), encode(border, end)
        low, high = _stable_before(text, start, border), _stable_after(text, border, end)
        n_low = len(text[low:border].encode())
        n_high = len(text[border:high].encode())
        keep = len(left) - _tokens_spanning(left[::-1], n_low, encoding)
        skip = _tokens_spanning(right, n_high, encoding)
        middle = np.asarray(encoding.encode_ordinary(text[low:high]), np.int32)
        return np.concatenate([left[:keep], middle, right[skip:]])

    return encode(0, len(text))


def decode_tree(
    ids: np.ndarray, encoding: tiktoken.Encoding, leaf: int = LEAF_CHARS
) -> bytes:
    """Bytes of a token list, joined from its halves."""
    if len(ids) <= leaf:
        return encoding.decode_bytes(ids.tolist())
    half = len(ids) // 2
    return decode_tree(ids[:half], encoding, leaf) + decode_tree(ids[half:], encoding, leaf)


def encoded(text: Column, vocabulary: str) -> Column:
    """Token ids (``array<int>``) of ``text``; null gives an empty list."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        encoding = byte_bpe(vocabulary)
        ids = [encode_tree(t.as_py() or "", encoding) for t in texts]
        offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        flat = np.concatenate([np.empty(0, np.int32), *ids])
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))

    # Marked so that Spark keeps one evaluation when several columns use the ids.
    return encode.asNondeterministic()(text)


def decoded(ids: Column, vocabulary: str) -> Column:
    """Bytes (``binary``) that a list of token ids stands for; null stays null."""

    @F.arrow_udf("binary")
    def decode(lists: pa.Array) -> pa.Array:
        encoding = byte_bpe(vocabulary)
        flat = lists.flatten().to_numpy(zero_copy_only=False)
        ends = np.cumsum([n.as_py() or 0 for n in pa.compute.list_value_length(lists)])
        starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
        return pa.array(
            [
                decode_tree(flat[a:b], encoding) if given else None
                for a, b, given in zip(starts, ends, lists.is_valid().to_pylist())
            ],
            pa.binary(),
        )

    return decode(ids)


def encode_documents(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` to every row, replacing such columns.

    Whole texts are encoded without special tokens; rows are independent.
    """
    return docs.withColumn("token_ids", encoded(F.col(text), vocabulary)).withColumn(
        "n_tokens", F.size("token_ids").cast("long")
    )
