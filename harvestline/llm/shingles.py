"""Sets of word runs as sorted 64-bit hashes, and MinHash signatures of them."""

from __future__ import annotations

import numpy as np

from harvestline.llm.hashing import SliceHashes, mix

_IS_BLANK = np.zeros(256, bool)
_IS_BLANK[[0x20, *range(0x09, 0x0E)]] = True


def shingle_set(text: str, words: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``words`` words of ``text``.

    Words are separated by ASCII white space and compared with A-Z in lower
    case. A text with fewer words counts as one run; without words, as none.
    """
    buffer = np.frombuffer(text.encode().lower(), np.uint8)
    inside = np.zeros(len(buffer) + 2, bool)
    inside[1:-1] = ~_IS_BLANK[buffer]
    borders = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = borders[::2], borders[1::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    hashes = SliceHashes(buffer).of(starts, ends)
    span = min(words, len(hashes))
    runs = np.full(len(hashes) - span + 1, span, np.uint64)
    for k in range(span):
        runs = mix(runs + hashes[k : k + len(runs)])
    return np.unique(runs)


def signature(shingles: np.ndarray, coordinates: int) -> np.ndarray:
    """The smallest shingle under each of several orders, 32 bits of each.

    Two sets agree in a coordinate with a probability equal to their
    similarity.
    """
    factors = mix(np.arange(1, coordinates + 1, dtype=np.uint64)) | np.uint64(1)
    smallest = [(shingles * f).min() for f in factors]
    return (mix(np.array(smallest, np.uint64)) >> np.uint64(32)).astype(np.uint32).view(np.int32)
