"""Toxicity scores from two class-conditional Kneser-Ney word models.

One model is learned from toxic texts and one from ordinary texts. Both count a word by
the number of different words it follows (its continuation count), with absolute
discounting, and back off to the continuation counts of the whole corpus, which both
classes share. What neither class knows thus costs both the same and says nothing.

A few words make a text toxic; summed over all words, their evidence would drown in the
small random differences of the others. So only what exceeds ``MARGIN`` counts. A text's
score is that sum over the square root of its length, turned into a probability on
training rows kept aside for it.

Words are compared without ASCII case and signs. Scripts that write no spaces are read
in overlapping pieces of a few characters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeledger.llm.labels import held_out, training_sample
from storeledger.llm.text import hash_words, mix, signed, text_slices

DISCOUNT = 0.75
MARGIN = 2.0
# A task packs about so many word pairs together.
_PAIRS_AT_ONCE = 2_000_000
_PAIRED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}]"
_LONGER = r"[\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"
_UNSPACED = f"({_PAIRED})(?=({_PAIRED}))|({_LONGER})(?=({_LONGER}{{1,3}}))"


def _spaced(text: Column) -> Column:
    """The text with spaces around overlapping pieces of scripts that write none."""
    # Most texts hold no sign from such scripts, which one quick search tells.
    return F.when(text.rlike(r"[^\x{0}-\x{DFF}]"), F.regexp_replace(text, _UNSPACED, " $1$2$3$4 ")).otherwise(text)


class ToxicityModel:
    """Words that are much likelier in toxic texts, and by how much."""

    def __init__(self, words: np.ndarray, counts: np.ndarray, shared: np.ndarray, types: np.ndarray):
        """``counts[c]`` holds each word's continuation count in class c, ``shared`` its share of those of the corpus and ``types[c]`` the words of class c."""
        backoff = DISCOUNT * types[:, None] * shared
        known = np.maximum(counts - DISCOUNT, 0)
        # Each class against what its back-off alone would give, as for a word that it does not know.
        likelier = np.log1p(np.divide(known, backoff, out=np.zeros_like(known), where=backoff > 0))
        evidence = likelier[1] - likelier[0] - MARGIN
        order = np.argsort(words)
        order = order[evidence[order] > 0]
        self.words, self.evidence = words[order], evidence[order]

    def scores(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Length-normalised evidence of each text; 0 for empty ones."""
        hashes, _, _, first = hash_words(data, bounds, lower=True, letters=True)
        if not len(self.words):
            return np.zeros(len(bounds) - 1)
        hashes = signed(hashes)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        sums = np.append(0, np.cumsum(np.where(self.words[at] == hashes, self.evidence[at], 0)))
        return (sums[first[1:]] - sums[first[:-1]]) / np.sqrt(np.maximum(np.diff(first), 1))


def _pairs(batch: pa.RecordBatch) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """(first row, end row, hashed words, the words before them, each text's first word); a text's first word follows 0."""
    for lo, hi, data, bounds in text_slices(batch.column("text")):
        words, _, _, first = hash_words(data, bounds, lower=True, letters=True)
        before = np.append(np.uint64(0), words[:-1])[: len(words)]
        before[first[:-1][first[:-1] < len(words)]] = 0
        yield lo, hi, words, before, first


def _class_counts(sample: DataFrame) -> DataFrame:
    """Continuation counts of each word (word, ordinary, toxic) in labelled texts."""

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.column("label").to_numpy(zero_copy_only=False)
            for lo, hi, words, before, first in _pairs(batch):
                label = np.repeat(labels[lo:hi], np.diff(first)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(label), pa.array(signed(words)), pa.array(signed(before))], ["label", "word", "before"])

    found = sample.select("text", "label").mapInArrow(pairs, "label int, word long, before long").distinct()
    return found.groupBy("word").agg(F.count_if(F.col("label") == 0).alias("ordinary"), F.count_if(F.col("label") == 1).alias("toxic"))


def _corpus_counts(texts: DataFrame, wanted: np.ndarray) -> dict[int | None, int]:
    """Continuation counts over all texts: those of the sorted words ``wanted``, and under None the sum of all others.

    Every distinct pair of words counts once. Pairs travel as 64-bit hashes, packed in
    rows of equal first two bytes, which leaves six bytes for each; only pairs of a
    wanted word name the word.
    """
    words_wanted = texts.sparkSession.sparkContext.broadcast(wanted)

    def packed(found: list[np.ndarray]) -> pa.RecordBatch:
        """One row for all pairs with equal first two bytes."""
        pair = np.unique(np.concatenate(found))
        bucket = (pair >> np.uint64(48)).astype(np.int32)
        begin = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])[: len(pair)])
        return rows_of(bucket[begin], np.zeros(len(begin), dtype=np.int64), pair, begin)

    def rows_of(bucket: np.ndarray, word: np.ndarray, pair: np.ndarray, begin: np.ndarray) -> pa.RecordBatch:
        offsets, low = (np.append(begin, len(pair)) * 6).astype(np.int32), pair.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6]
        pairs = pa.BinaryArray.from_buffers(pa.binary(), len(begin), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(low))])
        return pa.RecordBatch.from_arrays([pa.array(bucket), pa.array(word), pairs], ["bucket", "word", "pairs"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, found, size = words_wanted.value, [], 0
        for batch in batches:
            for _, _, words, before, _ in _pairs(batch):
                pair, word = mix(words + mix(before + np.uint64(1))), signed(words)
                if len(known):
                    hit = known[np.minimum(np.searchsorted(known, word), len(known) - 1)] == word
                    few, first = np.unique(pair[hit], return_index=True)
                    yield rows_of((few >> np.uint64(48)).astype(np.int32), word[hit][first], few, np.arange(len(few)))
                    pair = pair[~hit]
                found.append(pair)
                size += len(pair)
                if size >= _PAIRS_AT_ONCE:
                    yield packed(found)
                    found, size = [], 0
        if size:
            yield packed(found)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, word = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)

        def counted(pair: np.ndarray, word: np.ndarray) -> pa.RecordBatch:
            _, first = np.unique(pair, return_index=True)
            words, counts = np.unique(word[first], return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(words), pa.array(counts.astype(np.int64))], ["word", "n"])

        for batch in batches:
            sizes = pc.binary_length(batch.column("pairs")).to_numpy() // 6
            low = np.frombuffer(b"".join(batch.column("pairs").to_pylist()), dtype=np.uint8).reshape(-1, 6)
            full = np.zeros((len(low), 8), dtype=np.uint8)
            full[:, :6] = low
            bucket = np.repeat(batch.column("bucket").to_numpy().astype(np.uint64), sizes) << np.uint64(48)
            pair = np.append(pair, full.view("<u8").ravel() | bucket)
            word = np.append(word, np.repeat(batch.column("word").to_numpy(), sizes))
            # Rows come by bucket; the last one may go on in the next batch.
            if len(pair):
                done = int(np.searchsorted(pair >> np.uint64(48), pair[-1] >> np.uint64(48)))
                yield counted(pair[:done], word[:done])
                pair, word = pair[done:], word[done:]
        yield counted(pair, word)

    rows = texts.select("text").mapInArrow(pack, "bucket int, word long, pairs binary").repartition("bucket").sortWithinPartitions("bucket")
    found = rows.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toArrow()
    return {word or None: n for word, n in zip(found["word"].to_pylist(), found["n"].to_pylist())}


def _fit(sample: DataFrame, texts: DataFrame) -> ToxicityModel:
    """The model of the labelled ``sample``, backed by the continuation counts of all ``texts``.

    Only words whose evidence can exceed the margin need a corpus count. If both classes
    know a word, its evidence lies below the logarithm of ``a / b``, whatever the corpus
    says; a word that no toxic text holds has none.
    """
    classes = _class_counts(sample).persist()
    types = np.array(classes.agg(F.count_if(F.col("ordinary") > 0), F.count_if(F.col("toxic") > 0)).first(), dtype=np.float64)
    a, b = ((F.col(c) - DISCOUNT) / float(max(t, 1)) for c, t in zip(("toxic", "ordinary"), types[::-1]))
    found = classes.where((F.col("toxic") > 0) & ((F.col("ordinary") == 0) | (a > b * float(np.exp(MARGIN))))).toArrow()
    classes.unpersist()
    words = np.sort(found["word"].to_numpy())
    order = np.argsort(found["word"].to_numpy())
    corpus = _corpus_counts(texts, words)
    shared = np.array([corpus.get(w, 0) for w in words.tolist()], dtype=np.float64) / max(sum(corpus.values()), 1)
    counts = np.stack([found[c].to_numpy()[order] for c in ("ordinary", "toxic")]).astype(np.float64)
    return ToxicityModel(words, counts, shared, types)


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a lightly penalised logistic curve, by Newton's method."""
    scale = max(float(np.abs(x).max(initial=0)), 1e-9)
    design, w = np.stack([x / scale, np.ones(len(x))], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        gradient = design.T @ (p - y) + 0.01 * w
        step = np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + 0.01 * np.eye(2), gradient)
        w -= np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return w[0] / scale, w[1]


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", threshold: float = 0.5, max_labelled: int = 20_000, carry: Column | None = None) -> DataFrame:
    """Toxicity of every text: ``id_col``, ``held_out``, ``score`` (0 to 1), ``predicted`` (score >= ``threshold``).

    One row for each row of ``docs``; other columns are left out, but ``carry`` may name
    one that is returned as ``carried``, which saves joining the scores back. The class
    models learn from at most ``max_labelled`` labelled texts outside the held-out fifth
    of ids; the shared counts cover all words of all ``docs``. Null and empty texts score as a text without evidence. If the
    labelled texts lack one of the classes, every score is the share of class 1
    (0 without any labelled text).
    """
    carried = [] if carry is None else [carry.alias("carried")]
    texts = docs.select(docs[id_col].alias("id"), _spaced(docs[text_col]).alias("text"), *carried)
    sample = training_sample(docs, labels, label_col, max_labelled, id_col, text_col).withColumn("text", _spaced(F.col("text")))
    kept_aside = F.pmod(F.xxhash64("id", F.lit("calibration")), F.lit(4)) == 0
    model = _fit(sample.where(~kept_aside), texts)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def differences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.scores(data, bounds) for _, _, data, bounds in text_slices(batch.column("text"), 2 << 20)]
            kept = [c for c in batch.schema.names if c != "text"]
            columns = [*[batch.column(c) for c in kept], pa.array(np.concatenate([np.zeros(0), *found]))]
            yield pa.RecordBatch.from_arrays(columns, [*kept, "difference"])

    schema = texts.drop("text").withColumn("difference", F.lit(0.0)).schema
    aside = sample.where(kept_aside)
    known = aside.select(F.struct("id", "label").alias("id"), "text")
    known = known.mapInArrow(differences, f"id {known.schema['id'].dataType.simpleString()}, difference double").select("id.label", "difference").toArrow()
    y = known["label"].to_numpy().astype(np.float64)
    slope, intercept = _logistic(known["difference"].to_numpy(), y) if 0 < y.sum() < len(y) else (0.0, None)
    score = F.lit(float(y.mean()) if len(y) else 0.0) if intercept is None else 1 / (1 + F.exp(-(F.col("difference") * slope + intercept)))
    out = texts.mapInArrow(differences, schema).select("id", held_out(F.col("id")).alias("held_out"), score.alias("score"), *["carried" for _ in carried])
    return out.withColumn("predicted", (F.col("score") >= threshold).cast("int")).withColumnRenamed("id", id_col)
