"""Hashes of words and word windows, computed on whole Arrow batches with numpy.

Words are runs of bytes other than the six ASCII white-space characters, so no
text is decoded. Batches are walked in slices of about a megabyte of text,
which bounds memory whatever the batch or document size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_STEP = np.uint64(0x9E3779B97F4A7C15)
_WINDOW = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finalizer of splitmix64)."""
    x = x + _STEP
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTES = np.arange(256, dtype=np.uint64)
_EXACT = mix(_BYTES)
_FOLDED = _EXACT.copy()
_FOLDED[65:91] = _EXACT[97:123]
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False
# Letters and digits, and the bytes of all characters beyond ASCII.
TERM_BYTES = np.array([chr(byte).isalnum() or byte > 127 for byte in range(256)])


def text_slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Slices of a string column: first row, the slice's bytes, and its row offsets in them.

    A null counts as an empty text.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1)
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray, fold_case: bool = False,
                word_bytes: np.ndarray = _IS_WORD) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and each row's first word (one more entry than rows).

    ``fold_case`` treats A-Z as a-z; ``word_bytes`` tells which of the 256 bytes words consist of.
    """
    inside = word_bytes[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    bounds = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros(0, dtype=np.uint64), bounds
    firsts = np.cumsum(inside)[starts] - 1
    letters = data[inside]
    lengths = np.diff(np.append(firsts, len(letters)))
    places = np.arange(len(letters)) - np.repeat(firsts, lengths)
    weights = mix(np.arange(int(lengths.max()), dtype=np.uint64)) | np.uint64(1)
    return mix(np.add.reduceat((_FOLDED if fold_case else _EXACT)[letters] * weights[places], firsts)), bounds


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for every run of ``size`` consecutive words (rows are not kept apart)."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = words[:n].copy()
    for i in range(1, size):
        out *= _WINDOW
        out += words[i:n + i]
    return mix(out)
