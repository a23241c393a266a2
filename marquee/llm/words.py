"""Vectorised word hashing over whole Arrow text columns.

A word is a maximal run of bytes outside ``[\\x20\\x09-\\x0D]``, with A-Z
lower-cased. Each word becomes one 64-bit hash; equal words always share it.
All functions work on bounded pieces of a batch, so memory does not grow with
the number of documents, and a document is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 19

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit."""
    x = values.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE = mix(np.arange(1, 257, dtype=np.uint64))


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and each row's offsets; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    raw = column.buffers()[2]
    return np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8), offsets


def pieces(offsets: np.ndarray, limit: int = PIECE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``limit`` bytes each, at least one row long."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), rows)
        yield first, last
        first = last


def place_weights(count: int, cache: list[np.ndarray] = [np.ones(1, np.uint64)]) -> np.ndarray:
    """Weights of the places within a word. They follow no rule that a patterned word could cancel out."""
    if len(cache[0]) < count:
        cache[0] = mix(np.arange(3, max(count, 1 << 12) + 3, dtype=np.uint64)) | np.uint64(1)
    return cache[0]


def hash_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of consecutive texts, and where each text's words begin in them.

    ``bounds`` are the texts' offsets in ``data``; the second array has one
    more entry than there are texts.
    """
    text = _LOWER[data[bounds[0]:bounds[-1]]]
    inner = bounds - bounds[0]
    apart = _SPACE[text]
    begins = ~apart
    begins[1:] &= apart[:-1]
    edges = inner[:-1][inner[:-1] < len(text)]
    begins[edges] = ~apart[edges]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    lead = starts[0]
    place = np.arange(lead, len(text)) - np.repeat(starts, np.diff(np.append(starts, len(text))))
    values = _BYTE[text[lead:]] * place_weights(int(place.max()) + 1)[place]
    values[apart[lead:]] = 0
    return mix(np.add.reduceat(values, starts - lead)), np.searchsorted(starts, inner)


def batch_words(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first, last, hashes, begins)`` for each piece of a text column."""
    data, offsets = text_buffers(column)
    for first, last in pieces(offsets):
        hashes, begins = hash_words(data, offsets[first:last + 1])
        yield first, last, hashes, begins
