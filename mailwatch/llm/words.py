"""Word hashes of many texts at once, as numpy arrays over Arrow's own text buffers.

A hash is a polynomial over the bytes of a word (or the words of a window), taken as the difference
of two running sums and then mixed, so equal content has equal hashes wherever it stands.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_BYTE_BASE, _WORD_BASE = 0x9E3779B97F4A7C17, 0xD6E8FEB86659FD93
_SLICE = 1 << 20
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over the whole result (one to one)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers_of(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64, and of its inverse, at least ``n`` of each."""
    if base not in _powers or len(_powers[base][0]) < n:
        size = max(n, 2 * _SLICE)
        both = []
        for b in (base, pow(base, -1, 1 << 64)):
            p = np.full(size, b, np.uint64)
            p[0] = 1
            both.append(np.multiply.accumulate(p))
        _powers[base] = (both[0], both[1])
    return _powers[base]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each begins (one more entry for the end)."""
    texts = texts.cast(pa.large_string())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[at[0]:at[-1]], at - at[0]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for every word of every text, and where each text's words begin.

    Works through slices of about 1 MB, cut between words, so memory does not follow the longest text.
    """
    data, at = text_bytes(texts)
    hashes, starts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    begin = 0
    while begin < len(data):
        end = begin + _SLICE
        while end < len(data):  # a slice ends where a word does
            gap = np.flatnonzero(_SPACE[data[end:end + _SLICE]])
            if len(gap):
                end += gap[0]
                break
            end += _SLICE
        end = min(end, len(data))
        part = data[begin:end]
        space = _SPACE[part]
        first = np.ones(len(part), bool)
        first[1:] = space[:-1]
        inside = at[np.searchsorted(at, begin):np.searchsorted(at, end)] - begin
        first[inside] = True
        first &= ~space
        word_at = np.flatnonzero(first)
        stop = np.ones(len(part) + 1, bool)
        stop[:-1] = space
        stop[inside] = True
        stop_at = np.flatnonzero(stop)
        word_end = stop_at[np.searchsorted(stop_at, word_at, "right")]
        power, inverse = _powers_of(_BYTE_BASE, len(part) + 1)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part.astype(np.uint64) + np.uint64(1)) * power[:len(part)], out=sums[1:])
        hashes.append(mix((sums[word_end] - sums[word_at]) * inverse[word_at]))
        starts.append(word_at + begin)
        begin = end
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), at)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for every run of ``size`` words, by the place of its first word (empty if too few)."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    power, inverse = _powers_of(_WORD_BASE, len(words) + 1)
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * power[:len(words)], out=sums[1:])
    return mix((sums[size:] - sums[:-size]) * inverse[:n] + np.uint64(size))


def inside_texts(begins: np.ndarray, size: int) -> np.ndarray:
    """For every window of ``size`` words over all texts: whether it lies within one text."""
    n = int(begins[-1]) - size + 1
    if n <= 0:
        return np.zeros(0, bool)
    inside = np.ones(n + size, bool)
    for back in range(1, size):
        ends = begins[1:] - back
        inside[ends[ends >= begins[:-1]]] = False
    return inside[:n]
