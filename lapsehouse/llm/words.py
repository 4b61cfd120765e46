"""Hash the words and word shingles of whole texts, many documents at a time, in numpy.

The functions work on the UTF-8 bytes of an Arrow string column inside a task.
White space and the letters A-Z are single bytes in UTF-8, so words are split
and lower-cased without decoding. A word's hash is a polynomial over its bytes
modulo 2**64, taken from one running sum over the whole chunk.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text hashed together; the arrays of a chunk take about 50 times as much. One longer text is a chunk of its own.
CHUNK_BYTES = 1 << 20

_rng = np.random.Generator(np.random.PCG64(20240229))
_BYTE_CODES = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER_CODES = _BYTE_CODES.copy()
_LOWER_CODES[65:91] = _BYTE_CODES[97:123]
_BASE = 0x9E3779B97F4A7C15
_SHINGLE_BASE = np.uint64(0xD6E8FEB86659FD93)

#: Byte classes: 0 separates tokens, and a token is a run of bytes of one other class.
WORDS = np.ones(256, np.uint8)
WORDS[[9, 10, 11, 12, 13, 32]] = 0
#: Words and runs of ASCII punctuation are tokens of their own.
WORDS_AND_SIGNS = WORDS.copy()
WORDS_AND_SIGNS[[b for b in range(33, 127) if not chr(b).isalnum()]] = 2


class Tokens(NamedTuple):
    """Token hashes of several documents; document i has ``hashes[offsets[i]:offsets[i + 1]]``."""

    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def _powers(base: int, n: int, cache: dict = {}) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64, at least ``n`` of them."""
    have = cache.get(base)
    if have is None or len(have) < n:
        factors = np.full(max(n, CHUNK_BYTES + 1), base, np.uint64)
        factors[0] = 1
        have = cache[base] = np.cumprod(factors, dtype=np.uint64)
    return have


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def text_chunks(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Split a string column into ``(first, last, bytes, offsets)`` of about :data:`CHUNK_BYTES`; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "")
    if not len(column):
        return
    _, where, data = column.buffers()
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    offsets = np.frombuffer(where, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1)
        last = min(last, len(column))
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def hash_tokens(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray = WORDS, lower: bool = True) -> Tokens:
    """Hash every token of the documents that ``offsets`` delimit in ``data``."""
    n = len(data)
    if not n:
        none = np.empty(0, np.int64)
        return Tokens(np.empty(0, np.uint64), np.zeros(len(offsets), np.int64), none, none)
    kind = classes[data]
    breaks = np.empty(n + 1, bool)
    breaks[0] = breaks[n] = True
    np.not_equal(kind[1:], kind[:-1], out=breaks[1:n])
    breaks[offsets] = True
    starts = np.flatnonzero(breaks[:-1] & (kind != 0))
    ends = np.flatnonzero(breaks[1:] & (kind != 0)) + 1
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((_LOWER_CODES if lower else _BYTE_CODES)[data] * _powers(_BASE, n)[:n], out=sums[1:])
    inverse = _powers(pow(_BASE, -1, 2**64), n)
    hashes = mixed((sums[ends] - sums[starts]) * inverse[starts])
    return Tokens(hashes, np.searchsorted(starts, offsets), starts, ends)


def shingles(hashes: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``size`` words of each document; fewer words make one shingle, no words none.

    Returns the shingles' hashes, repeats included, and the offsets of each document's.
    """
    words = np.diff(offsets)
    counts = np.where(words >= size, words - size + 1, np.minimum(words, 1))
    out = np.concatenate([[0], np.cumsum(counts)])
    if not out[-1]:
        return np.empty(0, np.uint64), out
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    factors = _powers(int(_SHINGLE_BASE), size + 1)
    runs = np.zeros(len(hashes), np.uint64)
    for k in range(size):
        runs += padded[k : k + len(hashes)] * factors[k]
    first = np.repeat(offsets[:-1] - out[:-1], counts)
    found = runs[first + np.arange(out[-1])]
    short = np.flatnonzero((words > 0) & (words < size))
    if len(short):
        whole = np.zeros(len(short), np.uint64)
        for k in range(size - 1):
            whole += np.where(words[short] > k, padded[offsets[short] + k], np.uint64(0)) * factors[k]
        found[out[short]] = whole + words[short].astype(np.uint64)
    return mixed(found), out
