"""Whole-column text scanning with NumPy.

Arrow hands a batch of texts over as one UTF-8 buffer with row offsets. The functions here find the words of
all rows at once and hash them, so that no Python string is made per word. Every word separator used by the
operators is an ASCII character, and bytes of longer UTF-8 characters are never ASCII, so scanning bytes gives
the same words as scanning characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 << 20
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1

WHITESPACE = tuple(range(0x09, 0x0E)) + (0x20,)
#: Everything in ASCII but digits and letters; letters are lower-cased before the test.
NON_ALPHANUMERIC = tuple(b for b in range(0x80) if not chr(b).isalnum())


@dataclass
class Words:
    """The words of a run of rows: byte bounds into ``data``, and the row (counted from 0) of each word."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    rows: int


def text_chunks(texts: pa.Array | pa.ChunkedArray, chunk_bytes: int = CHUNK_BYTES) \
        -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of whole rows of about ``chunk_bytes``.

    Yields (first row, end row, bytes, row bounds into the bytes). Nulls count as empty texts, and a text longer
    than ``chunk_bytes`` forms a run of its own, so no text is ever cut.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if len(texts) == 0:
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, dtype=np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + chunk_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


@lru_cache(maxsize=8)
def _tables(separators: tuple[int, ...], lower: bool) -> tuple[np.ndarray, np.ndarray]:
    fold = np.arange(256, dtype=np.uint8)
    if lower:
        fold[ord("A"):ord("Z") + 1] += 32
    inside = np.ones(256, dtype=bool)
    inside[list(separators)] = False
    return fold, inside


def find_words(data: np.ndarray, bounds: np.ndarray, separators: tuple[int, ...] = WHITESPACE,
               lower: bool = True) -> Words:
    """The maximal runs of non-separator bytes of each row; A-Z are lower-cased first if ``lower``."""
    fold, inside = _tables(separators, lower)
    data = fold[data] if lower else data
    filled = bounds[:-1] < bounds[1:]
    word = inside[data]
    before = np.empty_like(word)
    before[1:] = word[:-1]
    before[bounds[:-1][filled]] = False
    after = np.empty_like(word)
    after[:-1] = word[1:]
    after[bounds[1:][filled] - 1] = False
    start = np.flatnonzero(word & ~before)
    end = np.flatnonzero(word & ~after) + 1
    return Words(data, start, end, np.searchsorted(bounds, start, side="right") - 1, len(bounds) - 1)


_powers: dict[str, np.ndarray] = {}


def _power(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..count-1 of the hash base and of its inverse, modulo 2**64."""
    if len(_powers.get("base", ())) < count:
        size = max(count, CHUNK_BYTES + 1)
        for name, base in (("base", _BASE), ("inverse", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["base"], _powers["inverse"]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


def prefix_hash(data: np.ndarray) -> np.ndarray:
    """Running polynomial hash of ``data``; gives the hash of any slice through ``slice_hash``."""
    base, _ = _power(len(data) + 1)
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * base[:len(data)], out=total[1:])
    return total


def slice_hash(total: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the slices [start, end); equal bytes have equal hashes wherever they stand."""
    _, inverse = _power(len(total))
    return mix((total[end] - total[start]) * inverse[start])


def word_hashes(words: Words) -> np.ndarray:
    return slice_hash(prefix_hash(words.data), words.start, words.end)


def gram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every ``size`` consecutive values; the result is ``size - 1`` shorter than ``hashes``."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.full(count, size, dtype=np.uint64)
    for i in range(size):
        total = total * np.uint64(_BASE) + hashes[i:i + count]
    return mix(total)
