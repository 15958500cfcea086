"""Words of many texts at once, as numpy arrays over the UTF-8 bytes of an Arrow column.

Both word rules used in this package are decided by single bytes (every byte of
a non-ASCII character is 0x80 or above), so a batch of texts is split without
decoding it and without a Python loop.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Text handled at once in a task; bounds the memory of the arrays below.
SLICE_BYTES = 4 << 20

_BYTES = np.arange(256)
#: Bytes of words split at white space: anything but space and 0x09-0x0D.
NOT_SPACE = (_BYTES != 0x20) & ~((_BYTES >= 0x09) & (_BYTES <= 0x0D))
#: Bytes of words made of digits, lower-case ASCII letters and non-ASCII characters.
ALPHANUMERIC = ((_BYTES >= 0x30) & (_BYTES <= 0x39)) | ((_BYTES >= 0x61) & (_BYTES <= 0x7A)) | (_BYTES >= 0x80)
#: Maps A-Z to a-z and leaves every other byte alone.
LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 0x20, _BYTES).astype(np.uint8)

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


class Words(NamedTuple):
    """Words of a batch: ``start``/``end`` byte offsets into ``data``; text ``i`` owns ``first[i]:first[i + 1]``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about SLICE_BYTES of text (one row at least)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = offsets(batch.column(column))[1:]
        at = 0
        while at < batch.num_rows:
            base = ends[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(ends, base + SLICE_BYTES, side="right")))
            yield batch.slice(at, stop - at)
            at = stop


def offsets(column: pa.Array) -> np.ndarray:
    """Byte offsets of each text, from 0; a null has no bytes."""
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    if not len(column):
        return np.zeros(1, np.int64)
    found = np.frombuffer(column.buffers()[1], kind)[column.offset:column.offset + len(column) + 1]
    return found.astype(np.int64) - int(found[0])


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts of the column on end, and each text's offsets; nulls are empty."""
    if column.null_count:
        column = column.fill_null("")
    ends = offsets(column)
    if not ends[-1]:
        return np.zeros(0, np.uint8), ends
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    base = int(np.frombuffer(column.buffers()[1], kind)[column.offset])
    return np.frombuffer(column.buffers()[2], np.uint8)[base:base + int(ends[-1])], ends


def split_words(column: pa.Array, letters: np.ndarray, lower: bool) -> Words:
    """Words (runs of ``letters`` bytes) of every text, optionally with A-Z lower-cased first."""
    data, ends = utf8(column)
    if lower:
        data = LOWER[data]
    inside = letters[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[ends] = True  # a word never runs on into the next text
    before, after = np.ones(len(data), bool), np.ones(len(data), bool)
    before[1:] = ~inside[:-1]
    after[:-1] = ~inside[1:]
    start = np.flatnonzero(inside & (before | edge[:-1]))
    end = np.flatnonzero(inside & (after | edge[1:])) + 1
    return Words(data, start, end, np.searchsorted(start, ends))


_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def hash_words(words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes (a polynomial in an odd base, then mixed)."""
    global _powers
    if len(_powers[0]) <= len(words.data):
        size = max(len(words.data) + 1, SLICE_BYTES + 1)
        grown = []
        for base in (_BASE, _INVERSE):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            grown.append(np.cumprod(steps, dtype=np.uint64))
        _powers = (grown[0], grown[1])
    up, down = _powers
    total = np.zeros(len(words.data) + 1, np.uint64)
    np.cumsum((words.data.astype(np.uint64) + np.uint64(1)) * up[:len(words.data)], out=total[1:])
    return mix((total[words.end] - total[words.start]) * down[words.start])


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))
