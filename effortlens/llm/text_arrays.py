"""Whole texts as numpy arrays: word boundaries and word hashes without per-word Python.

Texts arrive as Arrow string columns.  A *run* is a maximal stretch of bytes
of one class inside one text; with the white-space classes below, runs are
the words ``[^\\x20\\x09-\\x0D]+``.  Hashes are 64-bit and the same in every
process and session.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SPACE_BYTES = [0x20, *range(0x09, 0x0E)]
BASE = np.uint64(0x9E3779B97F4A7C15)

# Class 0 separates words, any other byte belongs to one.
WORD_CLASSES = np.ones(256, np.uint8)
WORD_CLASSES[SPACE_BYTES] = 0

# Letters and digits (bytes of non-ASCII characters count as letters) apart from punctuation.
TOKEN_CLASSES = np.full(256, 2, np.uint8)
TOKEN_CLASSES[SPACE_BYTES] = 0
TOKEN_CLASSES[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit moves every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = np.uint64(pow(int(BASE), -1, 1 << 64))
    factors = np.full(size, BASE)
    factors[0] = 1
    inverses = np.full(size, inverse)
    inverses[0] = 1
    return np.multiply.accumulate(factors), np.multiply.accumulate(inverses)


def text_slices(column: pa.Array, max_bytes: int = 1 << 19) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into slices of about ``max_bytes``: first row, bytes, row offsets.

    A null text counts as empty.  A slice holds at least one whole text, so
    memory follows the longest single text, not the batch.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def runs(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each run in text order, and the run count of each text."""
    texts = len(offsets) - 1
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(texts, np.int64)
    kind = classes[data]
    edge = np.ones(len(data) + 1, bool)
    edge[1:-1] = kind[1:] != kind[:-1]
    edge[offsets] = True
    bounds = np.flatnonzero(edge)
    starts, ends = bounds[:-1], bounds[1:]
    real = kind[starts] > 0
    starts, ends = starts[real], ends[real]
    powers, inverses = _powers(1 << max(20, int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * inverses[starts])
    counts = np.diff(np.searchsorted(starts, offsets))
    return hashes, counts


def shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """Distinct hashes of ``width`` successive words of one text, ascending.

    A text with fewer words has one shingle of them all; one without words has none.
    """
    if not len(hashes):
        return hashes
    width = min(width, len(hashes))
    size = len(hashes) - width + 1
    total = np.zeros(size, np.uint64)
    for k in range(width):
        total = total * BASE + hashes[k:k + size]
    return np.unique(mix(total))
