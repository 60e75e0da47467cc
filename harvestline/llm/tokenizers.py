"""Vocabularies of public tokenizers, loaded once per Python worker."""

from __future__ import annotations

import base64
import json
import os
import struct
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
import tokenizers

# Split pattern of the byte-level vocabularies: contractions, letters, digits
# and other signs with an optional leading blank, then runs of white space.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder`` (default: TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in a ``.json`` file.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the characters from U+0100 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {
        chr(256 + i): b for i, b in enumerate(others)
    }


def _json_ranks(path: str) -> tuple[dict[bytes, int], dict[str, int]]:
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    symbols = _byte_symbols()
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {
        bytes(symbols[c] for c in token): i
        for token, i in spec["model"]["vocab"].items()
        if token not in special
    }
    return ranks, special


def _rank_file(path: str) -> dict[bytes, int]:
    with open(path, "rb") as f:
        return {
            base64.b64decode(token): int(rank)
            for token, rank in (line.split() for line in f if line.strip())
        }


@lru_cache(maxsize=4)
def byte_bpe(path: str) -> tiktoken.Encoding:
    """The encoding of a ``.tiktoken`` rank file or a byte-level ``.json`` file.

    Tokens marked as special in a ``.json`` file keep that role; a rank file
    has none.
    """
    if path.endswith(".json"):
        ranks, special = _json_ranks(path)
    else:
        ranks, special = _rank_file(path), {}
    return tiktoken.Encoding(
        os.path.basename(path),
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special,
    )


def is_stable_cut(text: str, i: int) -> bool:
    """Whether ``text`` may be cut before character ``i`` without changing tokens.

    A white-space run that follows a visible character always begins a new
    match of the split pattern, whatever stands further left or right.
    """
    return text[i] in " \n" and not text[i - 1].isspace() and text[i - 1] > " "


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordEncoder:
    """Token ids of whole texts from a ``.json`` vocabulary that ignores white space.

    Blanks and line ends always part two tokens, and so does the end of a
    word before a punctuation mark. The library therefore only encodes the
    distinct strings between them, and the texts are put together from these.
    """

    # Characters of the strings that are remembered; all are forgotten beyond it.
    REMEMBERED = 4_000_000
    # Texts are cut up as long as they hold fewer characters than this together.
    AT_ONCE = 1 << 20

    def __init__(self, path: str) -> None:
        # Spark runs a task on every core already.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._library = tokenizers.Tokenizer.from_file(path)
        self._model = self._library.model
        self._known, self._size = {"": b""}, 0

    def _learn(self, strings: set[str]) -> None:
        new, whole = set(), []
        for s in strings:
            word = s.rstrip(".,;:!?")
            if word and word[-1].isalpha() and word != s:
                whole.append((s, word))
                new.update((word, s[len(word) :]))
            else:
                new.add(s)
        new = new.difference(self._known)
        # Letters alone are one word whatever the split pattern is.
        plain = [s for s in new if s.isascii() and s.isalpha()]
        for s in plain:
            self._known[s] = _packed([t.id for t in self._model.tokenize(s.lower())])
        other = list(new.difference(plain))
        for s, found in zip(other, self._library.encode_batch_fast(other, add_special_tokens=False)):
            self._known[s] = _packed(found.ids)
        for s, word in whole:
            self._known[s] = self._known[word] + self._known[s[len(word) :]]
        self._size += sum(map(len, new)) + sum(len(s) for s, _ in whole)

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text, four little-endian bytes each; null is empty."""
        held, size = [], 0
        for value in texts:
            text = (value.as_py() or "").replace("\n", " ")
            held.append(text.split(" "))
            size += len(text)
            if size >= self.AT_ONCE:
                yield from self._joined(held)
                held, size = [], 0
        yield from self._joined(held)

    def _joined(self, held: list[list[str]]) -> Iterator[bytes]:
        if self._size > self.REMEMBERED:
            self._known, self._size = {"": b""}, 0
        self._learn(set().union(*held).difference(self._known))
        for strings in held:
            yield b"".join(map(self._known.__getitem__, strings))


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of a vocabulary, which later tasks of a worker find with the
    strings that it knows already."""
    return WordEncoder(path)
