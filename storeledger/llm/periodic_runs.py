"""Find stretches of a text that repeat themselves over and over, and collapse them.

A run is a stretch of consecutive words with a smallest period: words one period apart
are equal, the stretch is long enough and holds enough periods, and no neighbouring
word extends it. Texts are compressed to a grammar first: frequent pairs of neighbours
become new symbols, round by round, until one symbol is left (Re-Pair). Every run
crosses the seam between the two halves of some symbol, so the seam of each distinct
symbol is searched once and what is found holds wherever the symbol stands in a text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.llm.text import hash_shingles, hash_words, mix, text_slices

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_PAIRS_AT_ONCE = 1 << 22


def _ranges(counts: np.ndarray) -> np.ndarray:
    """0 .. count - 1 for each count, one after the other."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


class _Texts:
    """Word hashes with prefix sums, to compare two stretches of any length in one step."""

    def __init__(self, words: np.ndarray):
        self.powers = np.full(len(words) + 1, _BASE, dtype=_U)
        self.powers[0] = 1
        np.multiply.accumulate(self.powers, out=self.powers)
        self.sums = np.zeros(len(words) + 1, dtype=_U)
        # Horner's rule would be sequential; sums of falling powers compare in the same way.
        np.cumsum(words * self.powers[:-1], out=self.sums[1:])

    def _equal(self, a: np.ndarray, b: np.ndarray, gap: np.ndarray, n: np.ndarray, side: int) -> np.ndarray:
        a, b = (a, b) if side > 0 else (a - n, b - n)
        return (self.sums[a + n] - self.sums[a]) * self.powers[gap] == self.sums[b + n] - self.sums[b]

    def common(self, a: np.ndarray, b: np.ndarray, most: np.ndarray, side: int) -> np.ndarray:
        """Equal words from places ``a`` and ``b`` > ``a`` on (``side`` 1) or before them (-1), ``most`` at most."""
        low, high, gap = np.zeros_like(most), most.copy(), b - a
        while (low < high).any():
            middle = (low + high + 1) >> 1
            same = self._equal(a, b, gap, middle, side)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low


def _seam_runs(texts: _Texts, pieces: np.ndarray, piece: int, start: np.ndarray, seam: np.ndarray, end: np.ndarray, least: int, times: int) -> tuple[np.ndarray, ...]:
    """(symbol, start, end, period) of the runs in ``start:end`` that cross ``seam``, for each symbol.

    Half of such a run lies on one side of the seam. There its first ``piece`` words
    come again one period further on, which rules out most periods at once.
    """
    found = []
    periods = (end - start) // times
    cuts = np.searchsorted(np.cumsum(periods), np.arange(0, periods.sum() + 1, _PAIRS_AT_ONCE))
    for lo, hi in zip(cuts, [*cuts[1:], len(periods)]):
        if lo == hi:
            continue
        symbol, q = np.repeat(np.arange(lo, hi), periods[lo:hi]), _ranges(periods[lo:hi]) + 1
        s, m, e = start[symbol], seam[symbol], end[symbol]
        right = np.flatnonzero(m + q + piece <= e)
        right = right[pieces[m[right]] == pieces[m[right] + q[right]]]
        left = np.flatnonzero(m - q - piece >= s)
        left = left[pieces[m[left] - piece] == pieces[m[left] - q[left] - piece]]
        # Two places one period apart; the equal words around them are the run.
        at = np.concatenate([m[right], m[left] - q[left]])
        both = np.concatenate([right, left])
        symbol, q, s, e = symbol[both], q[both], s[both], e[both]
        begin = at - texts.common(at, at + q, at - s, -1)
        stop = at + q + texts.common(at, at + q, e - at - q, 1)
        good = (stop - begin >= np.maximum(least, times * q))
        found.append(np.stack([symbol, begin, stop, q])[:, good])
    if not found:
        return tuple(np.zeros((4, 0), dtype=np.int64))
    symbol, begin, stop, q = np.concatenate(found, axis=1)
    # Multiples of a period give the same stretch again; the smallest one counts.
    order = np.lexsort((q, stop, begin, symbol))
    symbol, begin, stop, q = symbol[order], begin[order], stop[order], q[order]
    first = np.append(True, (symbol[1:] != symbol[:-1]) | (begin[1:] != begin[:-1]) | (stop[1:] != stop[:-1]))[: len(q)]
    return symbol[first], begin[first], stop[first], q[first]


def _chosen_pairs(key: np.ndarray, inside: np.ndarray) -> np.ndarray:
    """Which neighbours to join in this round: those whose pair is more frequent than the pairs that overlap it.

    Equal pairs are treated alike wherever they stand. Frequencies count by their
    magnitude and ties are broken by a hash, so a round joins a good part of all symbols.
    """
    _, which, count = np.unique(key, return_inverse=True, return_counts=True)
    rank = (np.frexp(count[which])[1].astype(_U) << _U(58)) | (mix(key.astype(_U)) >> _U(6))
    rank = np.where(inside, rank | _U(1), _U(0))
    # In a row of one symbol all pairs are equal and overlap; every second one is taken.
    new = np.append(True, (rank[1:] != rank[:-1]) | (rank[1:] == 0))
    begin = np.flatnonzero(new)
    group = np.cumsum(new) - 1
    top = rank[begin]
    beats = (top > np.append(_U(0), top[:-1])) & (top > np.append(top[1:], _U(0)))
    return beats[group] & ((np.arange(len(key)) - begin[group]) % 2 == 0)


def grammar_runs(words: np.ndarray, bounds: np.ndarray, least: int = 24, times: int = 3) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, period) of all runs in the sequences ``words[bounds[i]:bounds[i+1]]``, by period and start."""
    texts, piece = _Texts(words), max(1, least // (2 * times))
    pieces = hash_shingles(words, piece)
    symbols = np.unique(words, return_inverse=True)[1].astype(np.int64)
    start, end = np.arange(len(words)), np.arange(1, len(words) + 1)
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    known, found = int(symbols.max(initial=0)) + 1, []
    while True:
        inside = owner[1:] == owner[:-1]
        if not inside.any():
            break
        key = symbols[:-1] * known + symbols[1:]
        left = np.flatnonzero(_chosen_pairs(key, inside))
        _, one, same = np.unique(key[left], return_index=True, return_inverse=True)
        # Search each new symbol's seam at one place, then carry the runs to all its places.
        long = np.flatnonzero(end[left[one] + 1] - start[left[one]] >= least)
        at = left[one[long]]
        symbol, begin, stop, q = _seam_runs(texts, pieces, piece, start[at], end[at], end[at + 1], least, times)
        if len(q):
            runs = np.bincount(long[symbol], minlength=len(one))
            order = np.argsort(long[symbol], kind="stable")
            begin, stop, q = (begin - start[at][symbol])[order], (stop - start[at][symbol])[order], q[order]
            place = np.repeat(left, runs[same])
            run = np.repeat((np.cumsum(runs) - runs)[same], runs[same]) + _ranges(runs[same])
            found.append(np.stack([start[place] + begin[run], start[place] + stop[run], q[run]]))
        # Join the pairs.
        symbols[left], end[left] = known + same, end[left + 1]
        keep = np.ones(len(symbols), dtype=bool)
        keep[left + 1] = False
        symbols, start, end, owner = symbols[keep], start[keep], end[keep], owner[keep]
        # Number the symbols anew, so that pair numbers stay small.
        symbols = np.unique(symbols, return_inverse=True)[1].astype(np.int64)
        known = int(symbols.max()) + 1
    if not found:
        return tuple(np.zeros((3, 0), dtype=np.int64))
    begin, stop, q = np.concatenate(found, axis=1)
    # A symbol that ends inside a run shows a part of it; only whole runs stay.
    order = np.lexsort((-stop, begin, q))
    begin, stop, q = begin[order], stop[order], q[order]
    reach = np.maximum.accumulate(stop + q * (len(words) + 1))
    whole = np.append(True, stop[1:] + q[1:] * (len(words) + 1) > reach[:-1])
    return begin[whole], stop[whole], q[whole]


def text_runs(words: np.ndarray, first: np.ndarray, least: int = 24, times: int = 3) -> tuple[np.ndarray, ...]:
    """(text, start, end, period) of all runs, sorted by text, start and period.

    ``first`` bounds each text's words. In a run every group of ``least // times`` words
    comes again in the same text, so only stretches made of such groups are compressed.
    """
    size = max(1, least // times)
    groups = hash_shingles(words, size)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    if not len(groups):
        return tuple(np.zeros((4, 0), dtype=np.int64))
    named = groups + mix(text[: len(groups)].astype(_U) + _U(1))
    order = np.argsort(named)
    equal = named[order[1:]] == named[order[:-1]]
    again = np.zeros(len(named) + 1, dtype=bool)
    again[order[1:]] = equal
    again[order[:-1]] |= equal
    again[:-1] &= np.arange(len(groups)) + size <= first[1:][text[: len(groups)]]
    # Rows of such groups within one text.
    row = np.where(again[:-1], text[: len(groups)] + 1, 0)
    edges = np.flatnonzero(np.diff(row, prepend=0, append=0))
    begin, stop = edges[:-1], edges[1:] + size - 1
    begin, stop = begin[row[begin] > 0], stop[row[begin] > 0]
    long = stop - begin >= least
    begin, stop = begin[long], stop[long]
    if not len(begin):
        return tuple(np.zeros((4, 0), dtype=np.int64))
    bounds = np.append(0, np.cumsum(stop - begin))
    place = np.repeat(begin, stop - begin) + _ranges(stop - begin)
    s, e, q = grammar_runs(words[place], bounds, least, times)
    s, e = place[s], place[e - 1] + 1
    order = np.lexsort((q, s))
    s, e, q = s[order], e[order], q[order]
    owner = text[s]
    return owner, s - first[owner], e - first[owner], q


def _kept_text(data: np.ndarray, bounds: np.ndarray, starts: np.ndarray, stops: np.ndarray, first: np.ndarray, keep: np.ndarray) -> pa.Array:
    """Each text's kept words joined by one space."""
    counts = np.add.reduceat(np.append(keep, False).astype(np.int64), first[:-1]) * (first[1:] > first[:-1])
    starts, stops = starts[keep], stops[keep].copy()
    # A word takes the separator behind it along, unless it is its text's last one.
    inner = np.ones(len(stops), dtype=bool)
    inner[np.cumsum(counts)[counts > 0] - 1] = False
    stops[inner] += 1
    change = np.zeros(len(data) + 1, dtype=np.int8)
    change[starts] += 1
    change[stops] -= 1
    taken = np.cumsum(change, dtype=np.int8)[:-1].astype(bool)
    spaces = np.zeros(len(data), dtype=bool)
    spaces[stops[inner] - 1] = True
    out = np.where(spaces, np.uint8(0x20), data)[taken]
    offsets = np.append(0, np.cumsum(taken))[bounds].astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(out)))


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 24, min_periods: int = 3) -> DataFrame:
    """The periodic runs of every text, and the text with one period of each run left.

    One row for each row of ``docs``: ``id_col``, ``n_words``, ``runs`` (an array of
    ``start``, ``length`` and ``period`` in words, counted from 0, by start and period)
    and ``collapsed``, the kept words joined by one space. A word goes if it stands in
    any run after that run's first period. A run has at least ``min_words`` words and
    ``min_periods`` periods, three or more. Null and empty texts have no words, no runs and an empty
    ``collapsed``. Repeated rows get equal results; other columns are left out. Words
    are known by 64-bit hashes. Each row is worked on alone, so nothing is shuffled.
    """
    if min_periods < 3:
        raise ValueError("a run needs three periods at least")
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, data, bounds in text_slices(batch.column("text"), 4 << 20):
                hashes, starts, stops, first = hash_words(data, bounds)
                text, start, end, period = text_runs(hashes, first, min_words, min_periods)
                change = np.zeros(len(hashes) + 1, dtype=np.int64)
                np.add.at(change, first[text] + start + period, 1)
                np.add.at(change, first[text] + end, -1)
                keep = np.cumsum(change)[:-1] == 0
                offsets = np.searchsorted(text, np.arange(hi - lo + 1)).astype(np.int32)
                items = pa.StructArray.from_arrays([pa.array(x.astype(np.int64)) for x in (start, end - start, period)], fields=list(run))
                columns = [batch.column("id").slice(lo, hi - lo), pa.array(np.diff(first).astype(np.int64)), pa.ListArray.from_arrays(pa.array(offsets), items)]
                kept = _kept_text(data, bounds, starts, stops, first, keep)
                yield pa.RecordBatch.from_arrays([*columns, kept.cast(pa.string())], ["id", "n_words", "runs", "collapsed"])

    schema = f"id {rows.schema['id'].dataType.simpleString()}, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    return rows.mapInArrow(find, schema).withColumnRenamed("id", id_col)


def strongest_run(runs) -> F.Column:
    """The run of an array of runs that holds most periods; of equals the first, then that of the smallest period. Null if there is none."""

    def better(a, b):
        # Exact comparison of two fractions; runs come sorted, so an equal one never wins.
        return F.when(b["length"] * a["period"] > a["length"] * b["period"], b).otherwise(a)

    return F.when(F.size(runs) > 0, F.aggregate(runs, F.get(runs, F.lit(0)), better))
