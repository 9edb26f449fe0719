"""Vectorised words and shingles of whole text columns, as 64-bit hashes.

A word is a run of bytes other than space, tab, newline, vertical tab, form feed and carriage
return; the letters A-Z count as a-z. Hashes depend on the word alone, so they agree between
tasks and runs. Different words or shingles share a hash with a probability near 2^-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text that are hashed at once; a longer text is hashed alone.
SLICE_BYTES = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits (a bijection)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


_BYTE_VALUES = np.where(_SPACE, np.uint64(0), mix(np.arange(1, 257, dtype=np.uint64) * _STEP)[_LOWER])


def _powers(n: int) -> np.ndarray:
    out = np.full(n, _STEP, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = _powers(4096)


def text_slices(texts: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row offsets) of consecutive slices of a text column; a null is an empty text."""
    for chunk in texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]:
        chunk = chunk.cast(pa.large_string()).fill_null("")
        offsets = np.frombuffer(chunk.buffers()[1], dtype=np.int64)[chunk.offset : chunk.offset + len(chunk) + 1]
        data = np.frombuffer(chunk.buffers()[2] or b"", dtype=np.uint8)
        row = 0
        while row < len(chunk):
            end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, side="right")) - 1)
            yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
            row = end


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and first byte of every word, and for each row (text between two offsets) its first word's index
    (one more entry closes the last row)."""
    word = ~_SPACE[data]
    first = word.copy()
    first[1:] &= ~word[:-1]
    inner = offsets[:-1][np.diff(offsets) > 0]
    first[inner] = word[inner]  # a word never runs on into the next row
    starts = np.flatnonzero(first)
    rows = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.empty(0, np.uint64), starts, rows
    place = np.arange(len(data)) - np.repeat(np.r_[0, starts], np.diff(np.r_[0, starts, len(data)]))
    powers = _POWERS if place.max() < len(_POWERS) else _powers(int(place.max()) + 1)
    return mix(np.add.reduceat(_BYTE_VALUES[data] * powers[place], starts)), starts, rows


def shingle_hashes(words: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words within a row, and each row's first index into them.

    A row with fewer words has one shingle, of all its words; a row without words has none."""
    counts = np.diff(rows)
    have = np.repeat(counts, counts)
    at = np.arange(len(words)) - np.repeat(rows[:-1] - rows[0], counts)
    padded = np.r_[words, np.zeros(size, np.uint64)]
    total = np.zeros(len(words), np.uint64)
    for k, power in enumerate(_powers(size)):
        part = padded[k : k + len(words)] * power
        total += np.where(at + k < have, part, np.uint64(k + 1))
    keep = (at + size <= have) | (at == 0)
    kept = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    return mix(total[keep]), np.r_[0, np.cumsum(kept)]


def shingle_sets(texts: pa.Array | pa.ChunkedArray, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, in row order."""
    for _, data, offsets in text_slices(texts):
        words, _, rows = word_hashes(data, offsets)
        hashes, ends = shingle_hashes(words, rows, size)
        for a, b in zip(ends[:-1], ends[1:]):
            yield np.unique(hashes[a:b])
