"""Hashes of the words of many texts at once."""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa

from gridcast.llm.batches import bytes_and_offsets

U = np.uint64
ODD = 0x9E3779B97F4A7C15
# Blanks: space and the control characters tab to carriage return. Everything else is part of a word.
IN_WORD = np.array([b not in (9, 10, 11, 12, 13, 32) for b in range(256)])


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range; different values stay different."""
    out = values ^ (values >> U(33))
    out = out * U(0xFF51AFD7ED558CCD)
    out ^= out >> U(33)
    out = out * U(0xC4CEB9FE1A85EC53)
    return out ^ (out >> U(33))


@functools.cache
def _byte_values(lower: bool) -> np.ndarray:
    codes = np.array([b + 32 if lower and 65 <= b <= 90 else b for b in range(256)], U)
    return mix(codes + U(ODD))


_POWERS: list[np.ndarray] = []


def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2^64."""
    if not _POWERS or len(_POWERS[0]) < count:
        base = 0xD1342543DE82EF95
        size = max(count, 1 << 21)
        _POWERS[:] = [np.concatenate([[U(1)], np.cumprod(np.full(size - 1, b, U), dtype=U)]) for b in (base, pow(base, -1, 1 << 64))]
    return _POWERS[0], _POWERS[1]


def prefix_hashes(data: np.ndarray, lower: bool = False) -> np.ndarray:
    """Running sums from which ``span_hashes`` takes the hash of any span."""
    up, _ = _powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, U)
    np.cumsum(_byte_values(lower)[data] * up[: len(data)], dtype=U, out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the spans; equal bytes give equal hashes wherever they stand."""
    _, down = _powers(len(sums))
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(U))


def word_hashes(texts: pa.Array, in_word: np.ndarray = IN_WORD) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, A-Z lower-cased, and where each text's words start.

    Words are runs of the bytes that ``in_word`` marks, by default what blanks
    separate. The second result has one more entry than there are texts.
    """
    data, offsets = bytes_and_offsets(texts)
    inside = np.zeros(len(data) + 1, bool)
    inside[: len(data)] = in_word[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    begins = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[begins] = inside[begins]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    last[begins[1:] - 1] = inside[begins[1:] - 1]
    starts = np.flatnonzero(first)
    hashes = span_hashes(prefix_hashes(data, lower=True), starts, np.flatnonzero(last) + 1)
    return hashes, np.searchsorted(starts, offsets)
