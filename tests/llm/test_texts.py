"""Text operators against brute-force versions; all texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute
import pytest
import tiktoken
from storeledger.llm.byte_bpe import decode_texts, encode_texts
from storeledger.llm.jaccard import pack_ranges, shared_ranges, similar_documents
from storeledger.llm.line_dedup import dedupe_lines
from storeledger.llm.mixing import mix_sources, route, source_key, source_targets
from storeledger.llm.passages import remove_repeats
from storeledger.llm.pretokens import SPLIT_PATTERN, rank_file, read_ranks
from storeledger.llm.text import WORD_PATTERN
from storeledger.llm.token_counts import count_tokens, rank_scores

SCHEMA = "doc_id long, text string, n_tokens string, kept string"
VOCABULARY = ["the", "Cat", "sat", "on", "a", "mat,", "été", "42", "x" * 60, "don't", "日本", "\x1c!"]


def words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Random texts, near copies, exact copies, a shared passage, null, empty and one very long text."""
    rng = random.Random(5)
    own = [f"w{i}" for i in range(3000)]
    found: list[str | None] = [" ".join(rng.choice(VOCABULARY) for _ in range(rng.choice([1, 2, 3, 30, 80]))) for _ in range(40)]
    passage = " ".join(rng.choice(own) for _ in range(50))
    for _ in range(12):
        base = [rng.choice(own) for _ in range(120)]
        found += [" ".join(base), " ".join([*base[:60], "changed", *base[61:]]).upper(), f"{' '.join(base[:70])} {passage}\n{rng.choice(own)}"]
    return [*found, found[50], found[50], None, "", " \n\t ", "far " * 4000 + "x" * 70_000, "a  b\n\n c\r\n d "]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with ids, and extra columns whose names clash with the results'."""
    return spark.createDataFrame([(i, t, "other", "column") for i, t in enumerate(texts)], SCHEMA).repartition(3)


def test_byte_bpe_equals_tiktoken_and_decodes_to_the_text(docs, texts):
    expected = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(rank_file()), special_tokens={})
    coded = encode_texts(docs, decode=True)
    for row in coded.collect():
        text = texts[row.doc_id] or ""
        assert np.frombuffer(row.token_ids, "<u4").tolist() == expected.encode_ordinary(text)
        assert row.n_tokens == len(row.token_ids) // 4
        assert bytes(row.decoded) == text.encode()
    assert {r.doc_id: r.text for r in decode_texts(coded).collect()} == {i: t or "" for i, t in enumerate(texts)}


def test_token_counts_are_those_of_the_most_probable_split(docs, texts):
    scores = rank_scores(read_ranks(rank_file()))

    def count(token: bytes) -> int:
        best = [(0.0, 0)]
        for end in range(1, len(token) + 1):
            ways = [(best[k][0] + scores[token[k:end]], -best[k][1] - 1) for k in range(max(0, end - 130), end) if token[k:end] in scores]
            score, fewer = max(ways)
            best.append((score, -fewer))
        return best[-1][1]

    import regex

    for row in count_tokens(docs).where("doc_id < 76").collect():
        assert row.n_tokens == sum(count(t.encode()) for t in regex.findall(SPLIT_PATTERN, texts[row.doc_id] or ""))


@pytest.mark.parametrize("cluster_size", [1000, 2])
def test_similar_documents_equal_all_pairs(docs, texts, cluster_size):
    sets = []
    for text in texts:
        w = words("".join(c.lower() if c.isascii() else c for c in text or ""))
        sets.append({tuple(w[k : k + 3]) for k in range(len(w) - 2)} if len(w) >= 3 else {tuple(w)} if w else set())
    root = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            for b in range(a):
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    got = similar_documents(docs, cluster_size=cluster_size).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_packed_ranges_are_small_and_link_the_sets_that_share_one():
    rng = np.random.default_rng(3)
    keys, names = rng.integers(0, 2**64, 100_000, dtype=np.uint64), rng.integers(0, 2**64, 100_000, dtype=np.uint64)
    keys[-3:] = keys[0]
    names[-1] = names[0]
    packed = pa.Table.from_batches([pack_ranges(keys[:50_000], names[:50_000], 256), pack_ranges(keys[50_000:], names[50_000:], 256)])
    assert packed.nbytes < 14 * len(keys)
    links = pa.concat_tables([shared_ranges(packed.filter(pa.compute.equal(packed["part"], part))) for part in range(256)])
    first, *others = sorted({int(names[0]), int(names[-3]), int(names[-2])})
    found = {(a % 2**64, b % 2**64) for a, b in zip(links["a"].to_pylist(), links["b"].to_pylist())}
    assert found == {(other, first) for other in others}


@pytest.mark.parametrize("shard", [5000, 1])
def test_repeated_passages_equal_counted_windows(docs, texts, shard):
    split = [words(t) for t in texts]
    seen = Counter(tuple(w[k : k + 35]) for w in split for k in range(len(w) - 34))
    for row in remove_repeats(docs, shard=shard).collect():
        w = split[row.doc_id]
        keep = [True] * len(w)
        for k in range(len(w) - 34):
            if seen[tuple(w[k : k + 35])] > 1:
                keep[k : k + 35] = [False] * 35
        assert (row.n_words, row.n_removed) == (len(w), keep.count(False))
        assert row.kept == " ".join(x for x, k in zip(w, keep) if k)


@pytest.mark.parametrize(("options", "third"), [({}, ("something else here", 2, 1)), ({"min_words": 5}, ("short\nsomething else here", 2, 0))])
def test_line_dedup_keeps_first_copies_and_short_lines_on_request(spark, options, third):
    rows = [
        (1, "one line of five words\nshort\n\nown text"),
        (2, "intro\none line of five words\nshort\n\nown text\nend"),
        (3, "short\nsomething else here"),
        (4, "one line of five words"),
        (5, None),
        (6, ""),
        (7, "kept"),
        (7, "kept"),
        (None, "one more line of six words"),
    ]
    got = dedupe_lines(spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS lines", "'x' AS key"), **options).collect()
    assert sorted(((r.doc_id or 0), r.text or "", r.lines, r.lines_removed) for r in got) == [
        (0, "one more line of six words", 1, 0),
        (1, "one line of five words\nshort\n\nown text", 4, 0),
        (2, "intro\nend", 6, 4),
        (3, *third),
        (4, "", 1, 1),
        (5, "", 0, 0),
        (6, "", 1, 0),
        (7, "kept", 1, 0),
        (7, "kept", 1, 0),
    ]


def test_line_dedup_removes_later_copies_of_any_length(spark):
    rows = [(1, "short\nall rights reserved.\nown"), (2, "all rights reserved.\nother"), (3, "今日は良い天気です。\nshort"), (4, "new\n今日は良い天気です。")]
    got = dedupe_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.text, r.lines_removed) for r in got} == {1: (rows[0][1], 0), 2: ("other", 1), 3: ("今日は良い天気です。", 1), 4: ("new", 1)}


def test_source_mix_comes_near_its_targets(spark):
    rng = random.Random(1)
    rows = [(i, "w " * rng.randint(0, 60), rng.choice(["a", "b", "ü", None])) for i in range(600)] + [(600, None, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "'x' AS mix_size", "'x' AS mix_group", "'x' AS target")
    mix = mix_sources(docs, source_key_array(docs))
    taken = Counter()
    for r in mix.documents.collect():
        assert 0 <= r.mix_copies <= 2 and r.mix_size == len(words(r.text))
        taken["1" if r.source is None else f"0{r.source}"] += r.mix_size * r.mix_copies
    assert sum(mix.targets.values()) == pytest.approx(1.5 * sum(mix.sizes.values()))
    for source, target in mix.targets.items():
        assert taken[source] == pytest.approx(target, rel=0.01)


def source_key_array(docs):
    from pyspark.sql import functions as F

    return F.array(source_key(docs["source"]))


def test_targets_stop_at_twice_the_source_and_flow_avoids_repetition():
    assert source_targets({"a": 10, "b": 100, "c": 100}, (3, 1, 2), 1.5, 2) == pytest.approx({"a": 20, "b": 295 / 3, "c": 590 / 3})
    # Documents of both sources fill what the others cannot without a second pass.
    flows = route({("a",): 10, ("a", "b"): 10, ("b",): 10}, {"a": 20, "b": 10}, 2)
    assert flows == {(("a",), "a"): 10, (("a", "b"), "a"): 10, (("b",), "b"): 10}


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, source string")
    for found in (encode_texts(empty), count_tokens(empty), similar_documents(empty), remove_repeats(empty), dedupe_lines(empty), mix_sources(empty, source_key_array(empty)).documents):
        assert found.count() == 0
