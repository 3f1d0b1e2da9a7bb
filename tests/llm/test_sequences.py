"""Periodic runs, conversation starts and web archives against brute force and round trips; all rows are made up for the tests."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from storeledger.llm.periodic_runs import collapse_runs, strongest_run
from storeledger.llm.prefix_trie import NodeTable, hashed_ends, prefix_trie
from storeledger.llm.text import WORD_PATTERN
from storeledger.llm.web_archives import archive_pages, normalise_stream, page_record, read_archives, read_fields


def words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def all_runs(w: list[str], least: int, times: int) -> list[tuple[int, int, int]]:
    """(start, length, period) by trying every period at every place."""
    found: dict[tuple[int, int], int] = {}
    for q in range(1, len(w) // times + 1):
        start = 0
        while start + q < len(w):
            end = start
            while end + q < len(w) and w[end] == w[end + q]:
                end += 1
            if end > start and end + q - start >= max(least, times * q):
                found.setdefault((start, end + q - start), q)
            start = end + 1
    return sorted((s, n, q) for (s, n), q in found.items())


@pytest.fixture(scope="module")
def repeating() -> list[str | None]:
    """Texts of a few words in rows that repeat, run into one another or are cut off, and odd ones."""
    rng = random.Random(8)
    found: list[str | None] = [None, "", " \n\t", "one", "far " * 9000, "a b " * 3 + "long " * 30 + "é 日本 " * 12, "a\x1cb  c\r\n" * 9]
    for _ in range(150):
        text: list[str] = []
        for _ in range(rng.randint(0, 6)):
            base = [rng.choice("abcdefghijklmnopqrstuvwxyz"[: rng.choice([1, 2, 3, 26])]) for _ in range(rng.randint(1, 14))]
            text += (base * 9)[: rng.randint(0, len(base) * 9)]
        found.append(" ".join(text))
    return [*found, found[20], found[20]]


@pytest.mark.parametrize(("least", "times"), [(24, 3), (5, 3), (1, 4)])
def test_periodic_runs_equal_all_periods_tried(spark, repeating, least, times):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(repeating)], "doc_id long, text string, runs string").repartition(3)
    found = collapse_runs(docs, min_words=least, min_periods=times).withColumn("top", strongest_run("runs")).collect()
    assert len(found) == len(repeating)
    for row in found:
        w = words(repeating[row.doc_id])
        expected = all_runs(w, least, times) if len(w) < 9000 else [(0, 9000, 1)]
        assert (row.n_words, [tuple(r) for r in row.runs]) == (len(w), expected)
        dropped = {i for s, n, q in expected for i in range(s + q, s + n)}
        assert row.collapsed == " ".join(x for i, x in enumerate(w) if i not in dropped)
        best = max(expected, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=None)
        assert (tuple(row.top) if row.top else None) == best


def test_node_table_gives_each_digest_its_own_slot():
    rng = np.random.default_rng(1)
    a, b = rng.integers(-(2**63), 2**63 - 1, (2, 5000))
    a[:100] = a[0]  # digests that differ in one half only
    table = NodeTable(np.append(a, a[:50]), np.append(b, b[:50]))
    assert sorted(table.slots(a, b)) == list(range(5000))
    assert set(table.slots(a, b + 1)) == {-1}
    assert NodeTable(a[:0], b[:0]).slots(a, b).max() == -1


@pytest.mark.parametrize("shard_rows", [500_000, 40])
def test_prefix_trie_equals_counted_starts(spark, shard_rows):
    rng = random.Random(2)
    rows, known = [(None, 1, "user", "no conversation", "x")], defaultdict(list)
    for c in [*range(60), 70_000, 140_000, -3]:
        for turn in range(rng.randint(1, 6)):
            role, text = rng.choice(["user", "user", None]), rng.choice(["hello there", "a b  c", None, ""])
            rows.append((c, turn or None, role, text, "x"))
            known[c].append((role or "", text or ""))
    known[99] = []
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, n_convs string").repartition(4)
    trie = prefix_trie(turns, spark.createDataFrame([(99,), (1,), (None,)], "conv_id long"), shard_rows)
    members = defaultdict(list)
    for c in sorted(known):
        for depth in range(len(known[c]) + 1):
            members[tuple(known[c][:depth])].append(c)
    expected = {}
    for path, through in members.items():
        below = [p for p in members if p[: len(path)] == path]
        leaves = [p for p in below if not any(len(q) == len(p) + 1 and q[: len(p)] == p for q in members)]
        saved = sum((len(members[p]) - 1) * len(words(p[-1][1])) for p in below if p)
        children = sum(len(p) == len(path) + 1 for p in below)
        ends = ",".join(str(c) for c in through if len(known[c]) == len(path))
        expected[through[0], len(path)] = (members[path[:-1]][0] if path else None, len(through), children, len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest() if ends else None)
    nodes = trie.nodes.join(hashed_ends(trie.paths), ["a", "b"], "left").collect()
    assert {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends_sha256) for r in nodes} == expected
    assert prefix_trie(turns.limit(0)).nodes.count() == 0


def test_normaliser_gives_each_record_its_own_member():
    payloads = [b"first", b"", b"x" * 3_000_000, b"first"]
    stream = gzip.compress(b"".join(part for i, p in enumerate(payloads) for part in page_record(str(i), "http://a/b c\r\nWARC-Type: x", p, "D", "2025-01-01T00:00:00Z")))
    out = io.BytesIO()
    index = list(normalise_stream(io.BytesIO(stream), out.write, {3: "0"}))
    assert [x["type"] for x in index] == ["response"] * 3 + ["revisit"]
    for line, payload in zip(index, [*payloads[:3], b""]):
        member = io.BytesIO(gzip.decompress(out.getvalue()[line["offset"] : line["offset"] + line["length"]]))
        fields = read_fields(member)
        assert fields["WARC-Record-ID"] == line["id"] and fields["WARC-Target-URI"] == "http://a/b%20c%0D%0AWARC-Type:%20x"
        assert member.read(int(fields["Content-Length"])).partition(b"\r\n\r\n")[2] == payload
    with pytest.raises(ValueError, match="not a WARC record"):
        list(normalise_stream(io.BytesIO(gzip.compress(b"plain text")), out.write, {}))


@pytest.mark.parametrize("least_bytes", [0, 10])
def test_archived_pages_come_back(spark, tmp_path, least_bytes):
    pages = [(1, "http://a", "same text for all"), (2, None, "same text for all"), (3, "http://c", None), (4, "u", ""), (5, "u", "ü" * 400_000), (6, "u", "short"), (7, "u", "short"), (None, "u", "same text for all"), (7, "u", "short"), (None, "u", "own")]
    rows = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, archive string").repartition(3)
    folder = f"file://{tmp_path}/archives"
    archives = archive_pages(rows, folder, least_bytes=least_bytes, stream_bytes=50)
    got = read_archives(archives, folder, range_bytes=300).collect()
    expected = []
    for page_id, url, text in pages:
        data = (text or "").encode()
        keeper = max((i for i, _, t in pages if (t or "") == (text or "") and i), default=None)
        again = keeper != page_id and len(data) >= least_bytes
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        expected.append((page_id and str(page_id), url, "revisit" if again else "response", str(keeper) if again else None, digest, len(data), None if again else data))
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, expected))
    listed = [json.loads(x) for a in archives.collect() for x in (tmp_path / "archives" / "archives" / a["index"]).read_text().splitlines()]
    assert len(listed) == len(pages)
    empty = f"file://{tmp_path}/empty"
    assert read_archives(archive_pages(rows.limit(0), empty), empty).count() == 0
