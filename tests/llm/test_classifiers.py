"""Classifiers on held-out rows and vector operators against brute force; all data is made up for the tests."""

from __future__ import annotations

import itertools
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from storeledger.llm.neighbours import nearest_neighbours
from storeledger.llm.quality import score_quality
from storeledger.llm.toxicity import score_toxicity
from storeledger.llm.vector_dedup import near_duplicates


@pytest.fixture(scope="module")
def labelled(spark):
    """Texts of random syllables; toxic ones hold words with a stem of their own, poor ones repeat a word."""
    rng = random.Random(3)

    def word() -> str:
        return "".join(rng.choice(["ta", "ri", "no", "ke", "su"]) for _ in range(rng.randint(1, 4)))

    docs, labels = [(9000, None), (9001, "")], []
    for i in range(900):
        text = [word() for _ in range(rng.randint(20, 120))]
        toxic, quality = int(i % 5 == 0), int(i % 4 != 0)
        if toxic:
            text[:: len(text) // 4] = [f"grblx{word()}" for _ in text[:: len(text) // 4]]
        if not quality:
            text = [w for w in text for _ in range(4)]
        docs.append((i, " ".join(text)))
        labels.append((i, toxic, quality))
    return spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'x' AS score", "'x' AS id"), spark.createDataFrame([*labels, (None, 1, 1), (9001, None, None)], "doc_id long, toxic int, quality int")


@pytest.mark.parametrize(("score", "column", "place"), [(score_toxicity, "toxic", 1), (score_quality, "quality", 2)])
def test_held_out_rows_are_told_apart(labelled, score, column, place):
    docs, labels = labelled
    known = {r.doc_id: r[column] for r in labels.collect()}
    got = {r.doc_id: r for r in score(docs, labels).collect()}
    assert len(got) == docs.count()
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 5 == 0) and 0 <= r.score <= 1 for i, r in got.items())
    held = [i for i, r in got.items() if r.held_out and known.get(i) is not None]
    assert np.mean([got[i].predicted == known[i] for i in held]) > 0.95


def test_toxic_words_of_ordinary_pieces_are_found(spark):
    """Only whole words tell the texts apart: all are built from the same syllables, or from the same signs without spaces."""
    rng = random.Random(4)
    syllables = ["ta", "ri", "no", "ke", "su"]
    words = ["".join(w) for w in itertools.product(syllables, repeat=4)]
    rng.shuffle(words)
    toxic_words, ordinary = words[:10], words[10:]
    docs, labels = [], []
    for i in range(1500):
        text, toxic = rng.choices(ordinary, k=100), int(i % 5 == 0)
        if toxic:
            text[20:80:20] = rng.choices(toxic_words, k=3)
        if i % 3 == 0:
            text = ["".join(rng.choices("天地人山川木", k=40)), ["鳥花", "花鳥"][toxic], "".join(rng.choices("天地人山川木", k=40))]
            text = ["".join(text)]
        docs.append((i, " ".join(text)))
        labels.append((i, toxic))
    known = dict(labels)
    got = score_toxicity(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int")).where("held_out").collect()
    for unspaced in (False, True):
        rows = [r for r in got if (r.doc_id % 3 == 0) == unspaced]
        assert np.mean([r.predicted for r in rows if known[r.doc_id]]) > 0.9
        assert np.mean([r.predicted for r in rows if not known[r.doc_id]]) < 0.05


def test_without_labels_or_texts(labelled):
    docs, labels = labelled
    assert {r.score for r in score_toxicity(docs, labels.limit(0)).collect()} == {0.0}
    assert {r.score for r in score_quality(docs, labels.limit(0)).collect()} == {0.5}
    assert score_toxicity(docs.limit(0), labels).count() == score_quality(docs.limit(0), labels).count() == 0


@pytest.fixture(scope="module")
def vectors(spark):
    """Random vectors with groups of near copies, exact copies and rows that take no part."""
    rng = np.random.default_rng(0)
    base = rng.standard_normal((1500, 16))
    base[1000:1200] = base[:10].repeat(20, axis=0) + 0.02 * rng.standard_normal((200, 16))
    base[1200:1300] = base[7]
    odd = [(1500, None), (1501, [0.0] * 16), (1502, [float("nan")] * 16), (1503, [None] * 16), (1504, [1.0] * 3)]
    return base, spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(base)] + odd, "vec_id long, embedding array<double>").selectExpr("*", "1 AS part", "1 AS id")


def test_nearest_neighbours_reach_the_recall_with_exact_distances(vectors):
    base, rows = vectors
    got: dict[int, list] = {}
    for r in nearest_neighbours(rows, rows.where("vec_id % 10 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    hits = 0
    for q, found in got.items():
        gaps = np.sqrt(((base - base[q]) ** 2).sum(1))
        assert [s for _, s in found] == pytest.approx(gaps[[i for i, _ in found]].tolist(), abs=1e-12)
        gaps[q] = np.inf
        hits += len({i for i, _ in found} & set(np.lexsort((np.arange(len(base)), gaps))[:10].tolist()))
    assert len(got) == 150 and hits >= 0.9 * 1500


def test_vectors_of_each_length_find_their_own_neighbours(spark):
    rng = np.random.default_rng(3)
    rows = {i: rng.standard_normal(n) for i, n in enumerate([8] * 700 + [5] * 300 + [3] * 4 + [2])}
    table = spark.createDataFrame([(i, v.tolist()) for i, v in rows.items()], "vec_id long, embedding array<double>").repartition(3)
    got: dict[int, set] = {}
    for r in nearest_neighbours(table, table.where("vec_id % 20 = 0 OR vec_id >= 1000")).collect():
        got.setdefault(r.query_id, set()).add(r.vec_id)
    hits = wanted = 0
    for q in [*range(0, 1000, 20), *range(1000, 1005)]:
        near = sorted((np.linalg.norm(v - rows[q]), i) for i, v in rows.items() if len(v) == len(rows[q]) and i != q)[:10]
        assert len(got.get(q, ())) == len(near)
        hits, wanted = hits + len({i for _, i in near} & got.get(q, set())), wanted + len(near)
    assert hits >= 0.9 * wanted


def test_near_duplicate_vectors_equal_all_pairs(vectors):
    base, rows = vectors
    unit = base / np.linalg.norm(base, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    root = np.arange(len(base))
    for _ in range(20):
        root = np.minimum(root, np.where(linked, root, len(base)).min(1))
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_duplicates(rows, visits=64).collect()}
    assert got == {i: (int(linked[i].sum()), int(root[i]), root[i] == i) for i in range(len(base))} | {i: (0, i, True) for i in range(1500, 1505)}


def test_links_are_found_from_both_sides_among_many_lists(spark):
    rng = np.random.default_rng(2)
    base = rng.standard_normal((16_000, 64))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    aside = base[1000:2000] - (base[1000:2000] * base[:1000]).sum(1, keepdims=True) * base[:1000]
    base[1000:2000] = 0.905 * base[:1000] + np.sqrt(1 - 0.905**2) * aside / np.linalg.norm(aside, axis=1, keepdims=True)
    rows = spark.createDataFrame(pa.table({"vec_id": np.arange(len(base)), "embedding": list(base)}))
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_duplicates(rows).collect()}
    assert got == {i: (int(i < 2000), i - 1000 if 1000 <= i < 2000 else i) for i in range(len(base))}


def test_empty_vectors(vectors):
    assert nearest_neighbours(vectors[1].limit(0), vectors[1]).count() == near_duplicates(vectors[1].limit(0)).count() == 0
