"""Splitting texts into words and hashing the words, on whole Arrow columns.

Word-level operators (shingles, suffix arrays, word counts) need a number for
each word of each text. Splitting strings in Python costs far more than the work
done on the words, so this module works on the UTF-8 bytes of an Arrow string
column: words come from a table of separator bytes, and a word's 64-bit hash from
prefix sums, both for all texts at once. Bytes of characters outside ASCII are
word bytes in every definition here, so no character is ever cut.

Two words have the same hash with a probability of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C55  # odd, so that it has an inverse modulo 2**64
_BLOCK = 1 << 18  # bytes hashed at once; with the size of slices it bounds what a worker needs


def _lower_ascii() -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


LOWER = _lower_ascii()
#: Word bytes after lower-casing: digits, letters and everything beyond ASCII.
ALNUM = np.array([chr(b).isalnum() or b >= 128 for b in range(128)] + [True] * 128)
#: Word bytes: everything but the space and the control characters 9 to 13.
NOT_SPACE = np.array([b != 32 and not 9 <= b <= 13 for b in range(256)])


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (one-to-one)."""
    h = h ^ (h >> np.uint64(33))
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


_POWERS: dict[int, list[np.ndarray]] = {}  # a plain dict, as workers get this module's functions by value


def _powers(n: int) -> list[np.ndarray]:
    """The powers of the base and of its inverse; only those asked for last are kept."""
    if n not in _POWERS:
        _POWERS.clear()
        _POWERS[n] = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            powers = np.full(n, base, dtype=np.uint64)
            powers[0] = 1
            _POWERS[n].append(np.multiply.accumulate(powers))
    return _POWERS[n]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and where each text begins and ends in them.

    A null counts as an empty text.
    """
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1]
    at = at.astype(np.int64)
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), np.zeros(len(at), np.int64)
    return np.frombuffer(data, dtype=np.uint8)[at[0]:at[-1]], at - at[0]


def split_words(texts: pa.Array, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts, lower-cased A to Z, and where each text's words begin.

    Returns ``(hashes, bounds)``: the words of text i are ``hashes[bounds[i]:bounds[i + 1]]``.
    """
    raw, at = text_bytes(texts)
    if not len(raw):
        return np.zeros(0, np.uint64), np.zeros(len(at), np.int64)
    data = LOWER[raw]
    inside = word_bytes[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = at[(at > 0) & (at < len(data))]  # a word never runs on into the next text
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return _hash_words(data, starts, ends), np.searchsorted(starts, at)


def _hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    out = np.empty(len(starts), dtype=np.uint64)
    first = 0
    while first < len(starts):
        origin = starts[first]
        last = max(int(np.searchsorted(starts, origin + _BLOCK)), first + 1)
        block = data[origin:ends[last - 1]]
        size = 2 * _BLOCK
        while size < len(block):
            size *= 2
        up, down = _powers(size)
        sums = np.zeros(len(block) + 1, dtype=np.uint64)
        np.cumsum((block + np.uint64(1)) * up[:len(block)], out=sums[1:])
        s, e = starts[first:last] - origin, ends[first:last] - origin
        out[first:last] = (sums[e] - sums[s]) * down[s]
        first = last
    return mix(out)


def shingles(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within each text, repeats kept.

    A text with fewer words, but not none, has one run: all its words. Returns
    ``(runs, bounds)`` as ``split_words`` does.
    """
    counts = np.diff(bounds)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out_bounds = np.concatenate(([0], np.cumsum(runs)))
    padded = np.concatenate((hashes, np.zeros(size, np.uint64)))
    at = np.arange(out_bounds[-1]) + np.repeat(bounds[:-1] - out_bounds[:-1], runs)
    left = np.repeat(bounds[1:], runs) - at  # words from here to the end of the text
    total = np.zeros(len(at), dtype=np.uint64)
    for k in range(size):
        word = padded[at + k]
        if k:
            word = np.where(left > k, word, np.uint64(0))
        total = total * np.uint64(0xD6E8FEB86659FD93) + word
    return mix(total), out_bounds


def in_slices(batch: pa.RecordBatch, column: str, limit: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each piece holds about ``limit`` bytes of text, or one row."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    total = np.cumsum(sizes, dtype=np.int64)
    first = 0
    while first < len(total):
        done = total[first - 1] if first else 0
        last = max(int(np.searchsorted(total, done + limit, side="right")), first + 1)
        yield batch.slice(first, last - first)
        first = last
