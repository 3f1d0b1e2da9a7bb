"""Shared text helpers: UTF-8 buffers of Arrow columns and word hashes.

Words are maximal runs of characters other than space and ASCII control
white space (``[^\\x20\\x09-\\x0D]+``). All of those separators are single bytes
in UTF-8, so words can be found and hashed on the raw bytes of a whole Arrow
batch at once, without making a Python string for each word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_U = np.uint64
_BLOCK = 1 << 16
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=_U)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over a 64-bit word (a bijection)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


_POWERS, _INVERSES = _powers(_BASE, _BLOCK), _powers(_INVERSE, _BLOCK)
_SEPARATORS = np.zeros(256, dtype=bool)
_SEPARATORS[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_SIGNS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_VALUES = mix(np.arange(1, 257, dtype=_U))
_VALUES[_SEPARATORS] = 0
_LOWER_VALUES = _VALUES.copy()
_LOWER_VALUES[ord("A") : ord("Z") + 1] = _VALUES[ord("a") : ord("z") + 1]


def text_slices(column: pa.Array, max_bytes: int = 8 << 20) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of whole rows of about ``max_bytes``.

    Yields (first row, end row, UTF-8 bytes, row bounds within those bytes).
    Nulls count as empty texts; a text over ``max_bytes`` is a slice of its own.
    """
    if len(column) == 0:
        return
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    lo = 0
    while lo < len(column):
        hi = max(lo + 1, int(np.searchsorted(bounds, bounds[lo] + max_bytes, side="right")) - 1)
        yield lo, hi, raw[bounds[lo] : bounds[hi]], bounds[lo : hi + 1] - bounds[lo]
        lo = hi


def hash_words(data: np.ndarray, bounds: np.ndarray, lower: bool = False, letters: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash every word of the texts ``data[bounds[i]:bounds[i+1]]``.

    Returns (64-bit hashes, byte starts, byte ends, first word index of each
    text with the word count appended). Equal words have equal hashes wherever
    they stand; ``lower`` reads A-Z as a-z, ``letters`` lets every other ASCII sign but
    digits part words as well, so that punctuation is no part of them. Works in blocks, so memory beyond the
    words themselves does not grow with the length of a text or a word.
    """
    n = len(data)
    is_word = ~(_SIGNS if letters else _SEPARATORS)[data]
    begins, ends = is_word.copy(), is_word.copy()
    begins[1:] &= ~is_word[:-1]
    ends[:-1] &= ~is_word[1:]
    full = bounds[1:] > bounds[:-1]
    at, to = bounds[:-1][full], bounds[1:][full] - 1
    begins[at], ends[to] = is_word[at], is_word[to]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    del begins, ends, is_word
    values = _LOWER_VALUES if lower else _VALUES
    if letters:
        values = np.where(_SIGNS, _U(0), values)
    hashes = np.zeros(len(starts), dtype=_U)
    carry, scale, unscale = 0, 1, 1
    step, unstep = pow(_BASE, _BLOCK, 1 << 64), pow(_INVERSE, _BLOCK, 1 << 64)
    inverse_at = np.empty(len(starts), dtype=_U)
    sums = np.zeros(_BLOCK + 1, dtype=_U)
    edges = np.arange(0, n + _BLOCK, _BLOCK)
    first, last = np.searchsorted(starts, edges), np.searchsorted(stops, edges, side="right")
    for k, b in enumerate(range(0, n, _BLOCK)):
        part = values[data[b : b + _BLOCK]]
        part *= _POWERS[: len(part)]
        np.cumsum(part, out=sums[1 : len(part) + 1])
        s, e = slice(first[k], first[k + 1]), slice(last[k], last[k + 1])
        hashes[e] += sums[stops[e] - b] * _U(scale) + _U(carry)
        hashes[s] -= sums[starts[s] - b] * _U(scale) + _U(carry)
        inverse_at[s] = _INVERSES[starts[s] - b] * _U(unscale)
        carry = (carry + int(sums[len(part)]) * scale) % (1 << 64)
        scale, unscale = scale * step % (1 << 64), unscale * unstep % (1 << 64)
    hashes *= inverse_at
    return mix(hashes), starts, stops, np.searchsorted(starts, bounds)


def hash_shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words that start at each word, ignoring text bounds; the last ``size - 1`` starts are left out."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=_U)
    out = hashes[:n].copy()
    for k in range(1, size):
        out *= _U(_BASE)
        out += hashes[k : k + n]
    return mix(out)


def hash_stretches(hashes: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hash of the words from each start up to its stop, in a few steps for all stretches of any length."""
    n = len(hashes)
    sums = np.zeros(n + 1, dtype=_U)
    np.cumsum(hashes * _powers(_BASE, n + 1)[:n], out=sums[1:])
    return mix((sums[stops] - sums[starts]) * _powers(_INVERSE, n + 1)[starts] + (stops - starts).astype(_U))


def signed(x: np.ndarray) -> np.ndarray:
    """Reinterpret 64-bit hashes as Spark's signed longs."""
    return x.view(np.int64)
