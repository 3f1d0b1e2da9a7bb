"""Join documents whose word n-gram sets overlap almost entirely.

Two sets with a Jaccard similarity of t differ in few n-grams. Cut the order of all
n-grams into more ranges than that: the two sets agree entirely in at least one range.
Sets that agree in a range become candidates, which loses no pair. Each cluster of
candidates is then joined through a prefix tree: the sets, in the global order of
n-grams, share the tree's upper branches, and a search adds up the overlap of a branch
once for all sets below it and leaves a branch when what remains cannot reach t.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.llm.graph import connected_components
from storeledger.llm.key_filter import key_filter, possible
from storeledger.llm.text import hash_shingles, hash_words, mix, signed, text_slices
from storeledger.session import ensure_checkpoint_dir

_U = np.uint64
_SPARE = 1.3
# Least number of parts that range names are dealt to, and the bytes kept of each name besides its part.
_PARTS = 256
_KEY_BYTES = 5


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted hashes of each text's distinct word n-grams; a text of fewer words has one n-gram, an empty one none."""
    for lo, hi, data, bounds in text_slices(column, 4 << 20):
        words, _, _, first = hash_words(data, bounds, lower=True)
        shingles = hash_shingles(words, size)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            if b - a >= size:
                yield np.unique(shingles[a : b - size + 1])
            else:
                yield mix(hash_shingles(words[a:b], b - a) + _U(b - a)) if b > a else words[:0]


def set_name(shingles: np.ndarray) -> np.uint64:
    """A 64-bit name that equal sets share."""
    return mix(mix(shingles ^ _U(0x5BD1E995)).sum(keepdims=True) + _U(len(shingles)))[0]


@lru_cache(maxsize=65536)
def _ranges(n: int, percent: int) -> tuple[tuple[int, int, int], ...]:
    """(size class, most n-grams that a pair may differ in, ranges) for each class in which a set of ``n`` meets partners.

    A class spans sizes within a factor of the threshold, so similar sets lie in the
    same class or in neighbouring ones, and the smaller set's class counts for both.
    """
    classes, low = [], 1
    while low <= n:
        high = low * 100 // percent + 1
        differ = (high - 1) * (100 - percent) // percent
        classes.append((len(classes), differ, int(_SPARE * differ) + 3))
        low = high
    return tuple(c for c in classes[-2:] if c[1])


def range_names(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Names of a set's ranges; similar but unequal sets have one in common."""
    mixed, top, out = mix(shingles + _U(1)), shingles >> _U(32), []
    for number, differ, ranges in _ranges(len(shingles), percent):
        place = (top * _U(ranges)) >> _U(32)
        starts = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
        sums, filled = np.add.reduceat(mixed, starts), place[starts]
        if len(starts) <= differ:
            # So few ranges hold anything that two sets may agree in empty ones only.
            empty = np.setdiff1d(np.arange(ranges, dtype=_U), filled)
            sums, filled = np.append(sums, np.zeros(len(empty), dtype=_U)), np.append(filled, empty)
        else:
            # Full ranges say more, so only the fullest go out, one more than may differ
            # (equally full ones by their content). Of two similar sets, the one whose
            # bar is higher has one of these in common with the other, which passes both.
            held = np.diff(np.append(starts, len(shingles)))
            full = np.lexsort((mix(sums), held))[len(held) - differ - 1 :]
            sums, filled = sums[full], filled[full]
        out.append(mix(sums + mix(filled + _U(number << 32))))
    return np.concatenate(out) if out else shingles[:0]


def pack_ranges(keys: np.ndarray, names: np.ndarray, parts: int) -> pa.RecordBatch:
    """One row for each part of the keys' order: the ends of its keys (5 bytes each) and the names of their sets (8 bytes each).

    Rows of single keys would take twice the space in a shuffle.
    """
    part = ((keys >> _U(32)) * _U(parts)) >> _U(32)
    order = np.argsort(part, kind="stable")
    part, ends, names = part[order], keys[order].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_KEY_BYTES], names[order]
    starts = np.flatnonzero(np.append(True, part[1:] != part[:-1])).tolist()
    pieces = [slice(a, b) for a, b in zip(starts, [*starts[1:], len(part)])]
    columns = [pa.array(part[starts].astype(np.int32)), pa.array([ends[x].tobytes() for x in pieces], pa.binary()), pa.array([names[x].tobytes() for x in pieces], pa.binary())]
    return pa.RecordBatch.from_arrays(columns, ["part", "keys", "names"])


def shared_ranges(rows: pa.Table) -> pa.Table:
    """Links (a, b) from each set to the first one that has a range in common with it, for the packed keys of one part."""
    ends = np.frombuffer(b"".join(rows["keys"].to_pylist()), dtype=np.uint8).reshape(-1, _KEY_BYTES)
    keys = np.zeros((len(ends), 8), dtype=np.uint8)
    keys[:, :_KEY_BYTES] = ends
    keys, names = keys.view("<u8").ravel(), np.frombuffer(b"".join(rows["names"].to_pylist()), dtype=_U)
    order = np.lexsort((names, keys))
    keys, names = keys[order], names[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    first = np.repeat(names[starts], np.diff(np.append(starts, len(keys))))
    linked = names != first
    return pa.table({"a": signed(names[linked]), "b": signed(first[linked])})


class PrefixTree:
    """Sorted sets in a tree where each edge carries the n-grams that all sets below have next."""

    def __init__(self, sets: list[np.ndarray]):
        grams, count = np.unique(np.concatenate([np.zeros(0, dtype=_U), *sets]), return_counts=True)
        self.shared = grams[count > 1]  # only these can be in common
        order = sorted(range(len(sets)), key=lambda i: sets[i].astype(">u8").tobytes())
        ordered = [sets[i] for i in order]
        shared = [0]
        for a, b in zip(ordered, ordered[1:]):
            n = min(len(a), len(b))
            differ = a[:n] != b[:n]
            shared.append(int(differ.argmax()) if differ.any() else n)
        self.nodes: list[list] = []  # each node before its children
        self.root = self._node(order, ordered, shared, 0, len(order), 0)

    def _node(self, order, ordered, shared, lo: int, hi: int, depth: int):
        """[n-grams of the edge as bits, those up to its end, smallest and largest set below, depth below the edge, sets that end or stand alone here, children, one of the sets below if all are connected, else -1]."""
        root: list = []
        waiting = [(root, lo, hi, depth)]
        while waiting:
            siblings, lo, hi, depth = waiting.pop()
            lengths = [len(s) for s in ordered[lo:hi]]
            below = len(ordered[lo]) if hi - lo == 1 else min(shared[lo + 1 : hi])
            children: list = []
            ending = [order[i] for i in range(lo, hi) if len(ordered[i]) == below]
            edge = ordered[lo][depth:below]
            end = int(np.searchsorted(self.shared, edge[-1], side="right")) if len(edge) else 0
            siblings.append([self._bits(edge), end, min(lengths), max(lengths), below, ending, children, -1])
            self.nodes.append(siblings[-1])
            at = next((i for i in range(lo, hi) if len(ordered[i]) > below), hi)
            while at < hi:
                end = at + 1
                while end < hi and shared[end] > below:
                    end += 1
                waiting.append((children, at, end, below))
                at = end
        return root[0]

    def _bits(self, grams: np.ndarray) -> int:
        """The shared n-grams among ``grams`` as the bits of a number, so that common ones are counted in one step."""
        at = np.searchsorted(self.shared, grams)
        inside = at < len(self.shared)
        at = at[inside][self.shared[at[inside]] == grams[inside]]
        bits = np.zeros(len(self.shared), dtype=np.uint8)
        bits[at] = 1
        return int.from_bytes(np.packbits(bits, bitorder="little").tobytes(), "little")

    def settle(self, find: Callable[[int], int]) -> None:
        """Mark the branches whose sets are all connected by now."""
        for node in reversed(self.nodes):
            if node[7] < 0:
                below = [*node[5], *(child[7] for child in node[6])]
                if min(below) >= 0 and len({find(i) for i in below}) == 1:
                    node[7] = below[0]

    def similar(self, wanted: np.ndarray, percent: int, skip: Callable[[int], bool]) -> Iterator[int]:
        """Sets that reach ``percent`` with ``wanted``, without those that ``skip`` names when they come up."""
        n, bits, waiting = len(wanted), self._bits(wanted), [(self.root, 0)]
        while waiting:
            (grams, end, least, most, depth, ending, children, joined), overlap = waiting.pop()
            if 100 * min(n, most) < percent * max(n, least) or joined >= 0 and skip(joined):
                continue
            overlap += (grams & bits).bit_count()
            if children:
                # With all that remains in common, would the smallest set below reach the threshold?
                reach = overlap + min((bits >> end).bit_count(), most - depth)
                if (100 + percent) * reach < percent * (n + least):
                    continue
                waiting += [(child, overlap) for child in children]
            if ending and 100 * overlap >= percent * (n + depth - overlap):
                yield from (i for i in ending if not skip(i))


def join_sets(names: np.ndarray, sets: list[np.ndarray], queries: range, percent: int, linked: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Links (larger name, smaller name) that connect what the similar pairs between ``queries`` and all sets connect.

    The sets marked in ``linked`` are known to be connected with one another.
    """
    root = list(range(len(sets)))
    if linked is not None and linked.any():
        first = int(linked.argmax())
        root = [first if known else i for i, known in enumerate(linked.tolist())]

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    tree = PrefixTree(sets)
    for done, q in enumerate(queries):
        if done & (done - 1) == 0:
            tree.settle(find)
        # Sets that are connected already need no further link.
        for other in tree.similar(sets[q], percent, lambda i: find(i) == find(q)):
            a, b = find(q), find(other)
            root[max(a, b)] = min(a, b)
    least: dict[int, int] = {}
    roots = [find(i) for i in range(len(sets))]
    for name, r in zip(names.tolist(), roots):
        least[r] = min(name, least.get(r, name))
    links = [(name, least[r]) for name, r in zip(names.tolist(), roots) if name != least[r]]
    return np.array([a for a, _ in links], dtype=np.int64), np.array([b for _, b in links], dtype=np.int64)


def _unpack(column: pa.ChunkedArray) -> list[np.ndarray]:
    return [np.frombuffer(x.as_py(), dtype=_U) for x in column]


def _join(percent: int) -> Callable[[pa.Table], pa.Table]:
    """Links (a, b) among the sets of a group; those marked as asking look for partners among all."""

    def join(rows: pa.Table) -> pa.Table:
        names, asking = rows["name"].to_numpy(), rows["asking"].to_numpy()
        # Asking sets come first; a set that came more than once is taken once.
        order = np.lexsort((names, ~asking))
        order = order[np.sort(np.unique(names[order], return_index=True)[1])]
        a, b = join_sets(names[order], _unpack(rows["shingles"].take(pa.array(order))), range(int(asking[order].sum())), percent, rows["linked"].to_numpy()[order] if "linked" in rows.column_names else None)
        return pa.table({"a": a, "b": b})

    return join


def _join_small(sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) within clusters of bounded size."""
    return sets.withColumn("asking", F.lit(True)).groupBy("cluster").applyInArrow(_join(percent), "a long, b long")


def _join_large(sets: DataFrame, percent: int, size: int) -> DataFrame:
    """Links (a, b) within clusters of any size, by tasks of about ``size`` sets.

    A cluster is first compared with one of its sets. What is linked to that needs no
    second look, and only the rest is compared with the whole cluster, in blocks, so
    that a cluster of near copies takes work in proportion to its size.
    """

    def with_first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for x, y in zip(_unpack(batch.column("shingles")), _unpack(batch.column("first"))):
                common = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(100 * common >= percent * (len(x) + len(y) - common))
            columns = [batch.column(c) for c in ("cluster", "name", "shingles")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(linked, pa.bool_())], ["cluster", "name", "shingles", "linked"])

    first = sets.where("name = cluster").select("cluster", F.col("shingles").alias("first"))
    compared = sets.join(first, "cluster").mapInArrow(with_first, "cluster long, name long, shingles binary, linked boolean").checkpoint()
    links = compared.where("linked AND name != cluster").select(F.col("name").alias("a"), F.col("cluster").alias("b"))
    blocks, parts = (F.ceil(n / size).cast("int") for n in (F.count("*"), F.count_if(~F.col("linked"))))
    blocks = compared.groupBy("cluster").agg(blocks.alias("blocks"), parts.alias("parts"))
    dealt = compared.join(blocks.where("parts > 0"), "cluster")
    block, part = (F.pmod(F.xxhash64("name"), F.col(c)).cast("int") for c in ("blocks", "parts"))
    every_block, every_part = (F.explode(F.sequence(F.lit(0), F.col(c) - 1)) for c in ("blocks", "parts"))
    members = dealt.select("cluster", block.alias("block"), every_part.alias("part"), "name", "shingles", "linked", F.lit(False).alias("asking"))
    asking = dealt.where("NOT linked").select("cluster", every_block.alias("block"), part.alias("part"), "name", "shingles", "linked", F.lit(True).alias("asking"))
    return members.unionByName(asking).groupBy("cluster", "block", "part").applyInArrow(_join(percent), "a long, b long").union(links)


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 3, percent: int = 90, cluster_size: int = 1000) -> DataFrame:
    """Groups of documents connected by a Jaccard similarity of at least ``percent`` % of their word ``size``-grams.

    One row for each row of ``docs``: ``id_col``, ``n_shingles`` (distinct n-grams) and
    ``component_id`` (smallest id reachable over links, its own included). Words are
    compared in lower case (A-Z). A text of fewer than ``size`` words has one n-gram,
    the whole; null and empty texts link with nothing. Copies are compared once.
    N-grams and sets are known by 64-bit hashes.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))

    # Each part is looked through by one task at a time, so their number follows the shuffle's.
    parts = max(_PARTS, 8 * int(spark.conf.get("spark.sql.shuffle.partitions")))

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, names, n, seen = [], [], 0, set()
            for shingles in shingle_sets(batch.column("text"), size):
                name = set_name(shingles)
                if name in seen:
                    continue
                seen.add(name)
                keys.append(range_names(shingles, percent))
                names.append(np.full(len(keys[-1]), name))
                n += len(keys[-1])
                if n > 1 << 20:
                    yield pack_ranges(np.concatenate(keys), np.concatenate(names), parts)
                    keys, names, n = [], [], 0
            if n:
                yield pack_ranges(np.concatenate(keys), np.concatenate(names), parts)

    packed = rows.select("text").mapInArrow(ranges, "part int, keys binary, names binary")
    candidates = connected_components(packed.groupBy("part").applyInArrow(shared_ranges, "a long, b long"))
    clusters = candidates.join(candidates.groupBy("component").agg(F.count("*").alias("n")), "component")
    clusters = clusters.select(F.col("node").alias("name"), F.col("component").alias("cluster"), "n").checkpoint()

    def sets_of(wanted: DataFrame) -> DataFrame:
        """(cluster, name, shingles) of the wanted sets; one may come more than once."""
        table = spark.sparkContext.broadcast(key_filter(wanted, "name"))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = {}
                for shingles in shingle_sets(batch.column("text"), size):
                    name = set_name(shingles)
                    if name not in found and possible(table.value, np.array([name]))[0]:
                        found[name] = shingles.tobytes()
                names = signed(np.array(list(found), dtype=_U))
                yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(list(found.values()), pa.binary())], ["name", "shingles"])

        return rows.select("text").mapInArrow(run, "name long, shingles binary").join(wanted, "name").select("cluster", "name", "shingles")

    links = _join_small(sets_of(clusters.where(F.col("n") <= cluster_size)).dropDuplicates(["name"]), percent)
    large = clusters.where(F.col("n") > cluster_size)
    if not large.isEmpty():
        links = links.union(_join_large(sets_of(large).dropDuplicates(["name"]).checkpoint(), percent, cluster_size))
    groups = connected_components(links)

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, names = [], []
            for shingles in shingle_sets(batch.column("text"), size):
                sizes.append(len(shingles))
                names.append(int(set_name(shingles).astype(np.int64)) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sizes, pa.int64()), pa.array(names, pa.int64())], ["id", "n_shingles", "name"])

    out = rows.mapInArrow(named, f"id {rows.schema['id'].dataType.simpleString()}, n_shingles long, name long")
    out = out.join(groups.withColumnRenamed("node", "name"), "name", "left").withColumn("component", F.coalesce("component", "name")).checkpoint()
    least = out.where("component IS NOT NULL").groupBy("component").agg(F.min("id").alias("least"))
    return out.join(least, "component", "left").select(F.col("id").alias(id_col), "n_shingles", F.coalesce("least", "id").alias("component_id"))
