"""Remove passages that occur more than once, wherever they stand.

A passage is any row of ``window`` consecutive words. Every window is filed under an
anchor, the smallest hashed word group in it, so that equal windows have equal anchors.
Text around an anchor that occurs in one place only cannot repeat and is dropped. Where
all places of an anchor have the same surroundings, these repeat as a whole. What is left
forms small shards by anchor; only here are words sent, once for each different
surroundings. Each shard gets a suffix automaton of its text that knows how often each row
of words occurs; its text is then streamed through the automaton for the longest row, up
to each word, that occurs again. Rows of at least ``window`` words mark what is removed.

Sending text to the automaton of its own shard, instead of all automata to all text,
keeps the work in proportion to the input.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.llm.key_filter import key_filter, possible
from storeledger.llm.text import hash_shingles, hash_stretches, hash_words, mix, signed, text_slices
from storeledger.session import ensure_checkpoint_dir

_U = np.uint64
_SPANS = "anchor long, passage long, start int, end int"


def anchored_runs(words: np.ndarray, first: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(anchor hash, text, first window, last window) for each run of windows of a text that have one anchor.

    Windows are numbered by their first word, in the order of ``words``. Anchors are half
    a window long: shorter ones would meet by chance in a large corpus.
    """
    size = (window + 1) // 2
    groups = hash_shingles(words, size)
    starts = len(words) - window + 1
    if starts <= 0:
        return words[:0], first[:0], first[:0], first[:0]
    # The leftmost smallest group of each window, by doubling the span looked at.
    at, span, wanted = np.arange(len(groups)), 1, window - size + 1
    while span < wanted:
        step = min(span, wanted - span)
        a, b = at[: len(at) - step], at[step:]
        at = np.where(groups[a] <= groups[b], a, b)
        span += step
    text = np.searchsorted(first, np.arange(starts), side="right") - 1
    inside = np.arange(starts) + window <= first[1:][text]
    begins = inside & np.append(True, (at[1:starts] != at[: starts - 1]) | (text[1:] != text[:-1]))
    begin = np.flatnonzero(begins)
    end = np.append(begin[1:], starts)
    # A run also ends where its text's last window does.
    end = np.minimum(end, first[1:][text[begin]] - window + 1)
    return groups[at[begin]], text[begin], begin, end - 1


class SuffixAutomaton:
    """All rows of words of some sequences, with the number of places where each occurs."""

    def __init__(self):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length, self.places = [-1], [0], [0]

    def _state(self, length: int, following: dict[int, int], link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        self.places.append(0)
        return len(self.next) - 1

    def _split(self, state: int, word: int, target: int) -> int:
        clone = self._state(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = clone
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = clone
            state = self.link[state]
        return clone

    def add(self, sequence: list[int], places: int) -> None:
        """Add a sequence that occurs in so many places."""
        last = 0
        for word in sequence:
            target = self.next[last].get(word)
            if target is not None:
                last = target if self.length[target] == self.length[last] + 1 else self._split(last, word, target)
            else:
                new, state = self._state(self.length[last] + 1, {}, 0), last
                while state >= 0 and word not in self.next[state]:
                    self.next[state][word] = new
                    state = self.link[state]
                if state >= 0:
                    target = self.next[state][word]
                    self.link[new] = target if self.length[target] == self.length[state] + 1 else self._split(state, word, target)
                last = new
            self.places[last] += places

    def finish(self) -> None:
        """Pass the places on to all shorter rows and find, for each state, the longest one that occurs again."""
        order = sorted(range(1, len(self.next)), key=self.length.__getitem__)
        for state in reversed(order):
            self.places[self.link[state]] += self.places[state]
        self.again = [0] * len(self.next)
        for state in order:
            self.again[state] = state if self.places[state] > 1 else self.again[self.link[state]]

    def repeated(self, sequence: list[int], window: int) -> list[tuple[int, int]]:
        """Stretches [start, end) of an added sequence covered by rows of at least ``window`` words that occur again."""
        state, out = 0, []
        for end, word in enumerate(sequence, 1):
            state = self.next[state][word]
            again = self.again[state]
            matched = end if again == state else self.length[again]
            if matched >= window:
                if out and end - matched <= out[-1][1]:
                    out[-1] = (min(out[-1][0], end - matched), end)
                else:
                    out.append((end - matched, end))
        return out


def _shard_spans(anchor: int, shard: dict[int, list], window: int) -> Iterator[tuple[int, int, int, int]]:
    """(anchor, passage, start, end) of what repeats in the passages of one anchor, given as {passage: [places, words]}."""
    sequences = {name: np.frombuffer(words, dtype=_U).tolist() for name, (places, words) in shard.items() if places and words}
    automaton = SuffixAutomaton()
    for name, sequence in sequences.items():
        automaton.add(sequence, shard[name][0])
    automaton.finish()
    for name, sequence in sequences.items():
        for start, end in automaton.repeated(sequence, window):
            yield anchor, name, start, end


def _repeats_by_automaton(passages: DataFrame, words: DataFrame, window: int) -> DataFrame:
    """(anchor, passage, start, end) for ``passages`` (anchor, passage, places), whose ``words`` (anchor, passage, words) may hold copies and others."""

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, shard = None, {}
        for batch in batches:
            found: list[tuple] = []
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if row[0] != anchor:
                    found += _shard_spans(anchor, shard, window)
                    anchor, shard = row[0], {}
                entry = shard.setdefault(row[1], [None, None])
                entry[0], entry[1] = entry[0] or row[2], entry[1] or row[3]
            yield table(found)
        yield table(list(_shard_spans(anchor, shard, window)))

    def table(found: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*found)) or [[]] * 4
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.int32()))], ["anchor", "passage", "start", "end"])

    # One shuffle brings the places and the words of an anchor together.
    rows = passages.select("anchor", "passage", "places", F.lit(None).cast("binary").alias("words"))
    rows = rows.union(words.select("anchor", "passage", F.lit(None).cast("long"), "words"))
    return rows.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(stream, _SPANS)


def _repeats_by_window(passages: DataFrame, words: DataFrame, window: int) -> DataFrame:
    """The same, counting window by window, for anchors with too many surroundings for one task."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, found in enumerate(batch.column("words")):
                found = np.frombuffer(found.as_py(), dtype=_U)
                starts = np.arange(len(found) - window + 1)
                hashes = signed(hash_stretches(found, starts, starts + window))
                columns = [pa.array(np.full(len(hashes), batch.column(c)[i].as_py())) for c in ("anchor", "passage", "places")]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(np.arange(len(hashes), dtype=np.int32)), pa.array(hashes)], ["anchor", "passage", "places", "start", "hash"])

    each = passages.select("anchor", "passage", "places").join(words.dropDuplicates(["anchor", "passage"]), ["anchor", "passage"])
    each = each.mapInArrow(windows, "anchor long, passage long, places long, start int, hash long")
    again = each.groupBy("anchor", "hash").agg(F.sum("places").alias("total")).where("total > 1")
    return each.join(again, ["anchor", "hash"]).select("anchor", "passage", "start", (F.col("start") + window).cast("int").alias("end"))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 35, shard: int = 5000) -> DataFrame:
    """Every text without the words covered by a window of ``window`` words that also starts elsewhere.

    One row for each row of ``docs``: ``id_col``, ``n_words``, ``n_removed`` and ``kept``
    (the words left, joined by one space). All copies of a passage go, the first one
    too, also within one text; windows are judged on the input, not on what is left.
    Null and empty texts have no words and an empty ``kept``. Other columns are left
    out. Texts and words are known by 64-bit hashes.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"), F.xxhash64(docs[text_col]).alias("name"))

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """(words, anchor, place, first window, last window, name, first window in its text) of the runs of some texts, each text once as far as known."""
        seen: set[int] = set()
        for batch in batches:
            names = batch.column("name").to_numpy()
            for lo, _, data, bounds in text_slices(batch.column("text"), 4 << 20):
                words, _, _, first = hash_words(data, bounds)
                anchor, text, begin, end = anchored_runs(words, first, window)
                new = np.array([not (name in seen or seen.add(name)) for name in names[lo : lo + len(bounds) - 1].tolist()], dtype=bool)[text]
                anchor, text, begin, end = anchor[new], text[new], begin[new], end[new]
                name, at = names[lo + text], begin - first[text]
                yield words, anchor, mix(name.view(_U) + mix(at.astype(_U))), begin, end, name, at
            if len(seen) > 1_000_000:
                seen.clear()

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, anchor, place, *_ in runs(batches):
            yield pa.RecordBatch.from_arrays([signed(anchor), signed(place)], ["anchor", "place"])

    # Copies of a whole text count as one place here, so only other repeats are followed up.
    texts = rows.select("name", "text")
    shared = texts.mapInArrow(anchors, "anchor long, place long").groupBy("anchor").agg(F.min("place").alias("least"), F.max("place").alias("most"))
    shared = shared.where("least != most").select("anchor").checkpoint()
    known = spark.sparkContext.broadcast(key_filter(shared, "anchor"))

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, *columns in runs(batches):
            wanted = np.flatnonzero(possible(known.value, columns[0]))
            anchor, place, begin, end, name, at = (column[wanted] for column in columns)
            passage = hash_stretches(words, begin, end + window)
            columns = [signed(anchor), signed(passage), signed(place), name, at.astype(np.int32), (end - begin + window).astype(np.int32)]
            yield pa.RecordBatch.from_arrays(columns, ["anchor", "passage", "place", "name", "at", "length"])

    places = texts.mapInArrow(passages, "anchor long, passage long, place long, name long, at int, length int")
    # Copies go before the join, so that the join may deal the rows of a frequent anchor to several tasks.
    places = places.dropDuplicates(["anchor", "place"]).join(shared, "anchor").checkpoint()
    distinct = places.groupBy("anchor", "passage").agg(F.count("*").alias("places"), F.min("place").alias("place"), F.first("length").alias("length"))
    sizes = distinct.groupBy("anchor").agg(F.count("*").alias("n"))
    distinct = distinct.join(sizes, "anchor").checkpoint()

    def words_of(listed: DataFrame) -> DataFrame:
        """(anchor, passage, words) at one place of each listed passage, and at a few other places."""
        table = spark.sparkContext.broadcast(key_filter(listed, "place"))

        def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for words, anchor, place, begin, end, *_ in runs(batches):
                wanted = np.flatnonzero(possible(table.value, place))
                begin, end = begin[wanted], end[wanted] + window
                found = pa.array([words[a:b].tobytes() for a, b in zip(begin.tolist(), end.tolist())], pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(signed(anchor[wanted])), pa.array(signed(hash_stretches(words, begin, end))), found], ["anchor", "passage", "words"])

        return texts.mapInArrow(fetch, "anchor long, passage long, words binary")

    few, many = distinct.where((F.col("n") > 1) & (F.col("n") <= shard)), distinct.where(F.col("n") > shard)
    repeats = distinct.where("n = 1 AND places > 1").select("anchor", "passage", F.lit(0).alias("start"), F.col("length").alias("end"))
    repeats = repeats.union(_repeats_by_automaton(few, words_of(few), window))
    if not many.isEmpty():
        repeats = repeats.union(_repeats_by_window(many, words_of(many), window))
    spans = places.select("anchor", "passage", "name", "at").join(repeats, ["anchor", "passage"])
    spans = spans.select("name", (F.col("at") + F.col("start")).alias("start"), (F.col("at") + F.col("end")).alias("end"))
    # A text that occurs more than once as a whole is repeated throughout, if it has a window.
    copies = rows.where("text IS NOT NULL").groupBy("name").count().where("count > 1").select("name", F.lit(0).alias("start"), F.lit(2**31 - 1).alias("end"))
    spans = spans.union(copies).groupBy("name").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans"))
    # Stored first, so that the join may deal the copies of a frequent text to several tasks.
    spans = spans.checkpoint()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, kept = [], [], []
            for lo, _, data, bounds in text_slices(batch.column("text"), 4 << 20):
                _, starts, stops, first = hash_words(data, bounds)
                for i, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
                    drop = np.zeros(b - a, dtype=bool)
                    if b - a >= window:
                        for span in batch.column("spans")[lo + i].as_py() or ():
                            drop[span["start"] : span["end"]] = True
                    words = np.flatnonzero(~drop) + a
                    counts.append(b - a)
                    removed.append(b - a - len(words))
                    kept.append(b" ".join(data[s:e].tobytes() for s, e in zip(starts[words].tolist(), stops[words].tolist())).decode())
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())], ["id", "n_words", "n_removed", "kept"])

    out = rows.join(spans, "name", "left").select("id", "text", "spans")
    return out.mapInArrow(cut, f"id {rows.schema['id'].dataType.simpleString()}, n_words long, n_removed long, kept string").withColumnRenamed("id", id_col)
