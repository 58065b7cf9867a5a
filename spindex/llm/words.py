"""Vectorised words and word hashes of Arrow text columns.

A word is a run of bytes other than space and the controls 0x09 to 0x0D, which
in UTF-8 text equals the pattern ``[^\\x20\\x09-\\x0D]+``. Texts are read in
blocks, so that the working memory does not depend on how long a text is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
BLOCK_BYTES = 1 << 20
SPACES = np.zeros(256, bool)
SPACES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_rng = np.random.default_rng(20240917)
_LETTERS = _rng.integers(1, 1 << 63, 256, dtype=U64)
_LETTERS[SPACES] = 0
_FOLDED = _LETTERS.copy()
_FOLDED[ord("A"):ord("Z") + 1] = _LETTERS[ord("a"):ord("z") + 1]
_BASE = U64(0x9E3779B97F4A7C15)
_BASE_INVERSE = U64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_ORDER = _rng.integers(1, 1 << 63, 4096, dtype=U64) | U64(1)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, U64)
    out[:1] = 1
    return np.cumprod(out, dtype=U64)


_POWERS, _INVERSES = _powers(_BASE, BLOCK_BYTES), _powers(_BASE_INVERSE, BLOCK_BYTES)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, joined, and the n + 1 offsets of the texts; null reads as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, where, data = column.buffers()
    offsets = np.frombuffer(where, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    joined = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return joined[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(column: pa.Array, most_bytes: int = 8 << 20) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive parts of a column, each of at most ``most_bytes`` of text or one row, with their first row."""
    _, offsets = text_bytes(column)
    begin = 0
    while begin < len(column):
        end = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + most_bytes, "right")) - 1)
        yield begin, column.slice(begin, end - begin)
        begin = end


def hash_words(data: np.ndarray, offsets: np.ndarray, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A 64-bit hash and the first byte of every word, and the n + 1 offsets of the texts among the words.

    ``fold_case`` makes A-Z equal to a-z.
    """
    letters = _FOLDED if fold_case else _LETTERS
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    hashes, begins = [np.zeros(0, U64)], [np.zeros(0, np.int64)]
    at, size = 0, BLOCK_BYTES
    while at < len(data):
        block = data[at:at + size]
        gap = SPACES[block]
        opens = ~gap
        opens[1:] &= gap[:-1] | first[at + 1:at + len(block)]
        start = np.flatnonzero(opens)
        end = at + len(block)
        if end < len(data) and len(start) and not gap[-1] and not first[end]:  # the last word may go on
            if len(start) == 1:
                size *= 2
                continue
            end, start = at + int(start[-1]), start[:-1]
            block = block[:end - at]
        if len(start):
            up, down = (_POWERS, _INVERSES) if len(block) <= BLOCK_BYTES else (_powers(_BASE, len(block)), _powers(_BASE_INVERSE, len(block)))
            sums = np.add.reduceat(letters[block] * up[:len(block)], start)
            hashes.append(mix(sums * down[start]))
            begins.append(start + at)
        at, size = end, BLOCK_BYTES
    begin = np.concatenate(begins)
    return np.concatenate(hashes), begin, np.searchsorted(begin, offsets)


def hash_windows(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of ``width`` words, by its first word; texts are not told apart."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, U64)
    out = np.full(n, U64(width))
    for i in range(width):
        out += words[i:i + n] * _ORDER[i]
    return mix(out)


def rolling_windows(words: np.ndarray, width: int) -> np.ndarray:
    """Like :func:`hash_windows`, at a cost that does not depend on ``width``."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, U64)
    sums = np.zeros(len(words) + 1, U64)
    np.cumsum(words * _powers(_BASE, len(words)), dtype=U64, out=sums[1:])
    return mix((sums[width:] - sums[:-width]) * _powers(_BASE_INVERSE, n))
