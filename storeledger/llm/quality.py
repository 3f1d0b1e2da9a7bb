"""Text quality from averaged subword embeddings.

Every word, pair of neighbouring words and run of three or four characters has a
learned vector, found by hash. A text is the average of its vectors, and a softmax
layer over it gives the probability of each class. A pair of equal words counts as
one and the same feature whatever the word, which lets the model see repetition.
The vectors are trained by stochastic gradient descent on labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.llm.labels import held_out, training_sample
from storeledger.llm.text import hash_words, mix, text_slices

BITS = 16
_U = np.uint64
_BLOCK = 1 << 18
_STEPS = mix(np.arange(100, 104, dtype=_U)) | _U(1)


def _bucket(x: np.ndarray) -> np.ndarray:
    return (mix(x) >> _U(64 - BITS)).astype(np.int64)


def features(data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of (features, start, end): text i owns the features [start[i], end[i]) of the block."""
    for size in (3, 4):
        for lo in range(0, max(len(data) - size + 1, 0), _BLOCK):
            wide = data[lo : lo + _BLOCK + size - 1].astype(_U) + _U(1)
            n = len(wide) - size + 1
            grams = sum(wide[k : k + n] * _STEPS[k] for k in range(size)) + _U(size)
            yield _bucket(grams), np.clip(bounds[:-1] - lo, 0, n), np.clip(np.maximum(bounds[1:] - size + 1, bounds[:-1]) - lo, 0, n)
    words, _, _, first = hash_words(data, bounds)
    yield _bucket(words + _U(9)), first[:-1], first[1:]
    pairs = words[:-1] * _STEPS[0] + words[1:]
    pairs[words[:-1] == words[1:]] = 0
    yield _bucket(pairs), np.minimum(first[:-1], len(pairs)), np.maximum(np.minimum(first[1:] - 1, len(pairs)), np.minimum(first[:-1], len(pairs)))


def train(samples: list[tuple[np.ndarray, np.ndarray, int]], dimensions: int = 8, epochs: int = 5, rate: float = 2.0, seed: int = 0) -> tuple[np.ndarray, float]:
    """Weights by feature and an intercept: a text's log odds are its mean weight plus the intercept.

    ``samples`` holds (distinct features, their shares of the text, label 0 or 1).
    """
    rng = np.random.default_rng(seed)
    vectors = ((rng.random((1 << BITS, dimensions)) - 0.5) / dimensions).astype(np.float32)
    softmax, bias = np.zeros((dimensions, 2), dtype=np.float32), np.zeros(2, dtype=np.float32)
    steps = epochs * len(samples)
    order = np.concatenate([rng.permutation(len(samples)) for _ in range(epochs)]) if samples else []
    for step, i in enumerate(order):
        ids, shares, label = samples[i]
        pace = 1 - step / steps
        hidden = shares @ vectors[ids]
        odds = hidden @ softmax + bias
        error = np.exp(odds - odds.max())
        error /= error.sum()
        error[label] -= 1
        back = softmax @ error
        softmax -= rate * pace * np.outer(hidden, error)
        bias -= 0.1 * pace * error
        vectors[ids] -= rate * pace * shares[:, None] * back
    return vectors @ (softmax[:, 1] - softmax[:, 0]), float(bias[1] - bias[0])


def _samples(sample: DataFrame) -> list[tuple[np.ndarray, np.ndarray, int]]:
    """Distinct features and their shares for each labelled text, found on the executors."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, data, bounds in text_slices(batch.column("text"), 1):
                total = np.zeros(1 << BITS)
                for found, start, end in features(data, bounds):
                    total += np.bincount(found[start[0] : end[0]], minlength=1 << BITS)
                at = np.flatnonzero(total)
                shares = (total[at] / max(total.sum(), 1)).astype(np.float32)
                columns = [batch.column("id").slice(lo, 1), batch.column("label").slice(lo, 1), pa.array([at.astype(np.uint16).tobytes()]), pa.array([shares.tobytes()])]
                yield pa.RecordBatch.from_arrays(columns, ["id", "label", "features", "shares"])

    id_type = sample.schema["id"].dataType.simpleString()
    found = sample.select("id", "label", "text").mapInArrow(extract, f"id {id_type}, label int, features binary, shares binary").toArrow().sort_by("id")
    rows = zip(found["features"], found["shares"], found["label"].to_pylist(), strict=True)
    return [(np.frombuffer(a.as_py(), np.uint16).astype(np.int64), np.frombuffer(b.as_py(), np.float32), label) for a, b, label in rows]


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", threshold: float = 0.3, max_labelled: int = 3_000) -> DataFrame:
    """Quality of every text: ``id_col``, ``held_out``, ``score`` (0 to 1), ``predicted`` (score >= ``threshold``).

    One row for each row of ``docs``; other columns are left out. The model learns
    from at most ``max_labelled`` labelled texts outside the held-out fifth of ids;
    without any, every score is 0.5. Null and empty texts get the intercept's score.
    """
    texts = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    model = docs.sparkSession.sparkContext.broadcast(train(_samples(training_sample(docs, labels, label_col, max_labelled, id_col, text_col))))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, intercept = model.value
        for batch in batches:
            found = [np.zeros(0)]
            for lo, hi, data, bounds in text_slices(batch.column("text"), 2 << 20):
                total, n = np.zeros(hi - lo), np.zeros(hi - lo)
                for ids, start, end in features(data, bounds):
                    sums = np.append(0, np.cumsum(weights[ids], dtype=np.float64))
                    total += sums[end] - sums[start]
                    n += end - start
                found.append(1 / (1 + np.exp(-np.clip(total / np.maximum(n, 1) + intercept, -500, 500))))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(np.concatenate(found))], ["id", "score"])

    out = texts.mapInArrow(score, f"id {texts.schema['id'].dataType.simpleString()}, score double")
    out = out.select("id", held_out(F.col("id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
    return out.withColumnRenamed("id", id_col)
