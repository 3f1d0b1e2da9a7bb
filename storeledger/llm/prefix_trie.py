"""Count how often conversations start alike, and what caching shared starts would save.

Conversations that begin with the same turns share a path from the root of a trie. Each
node is known by a 128-bit digest of the turns that lead to it. Spark counts the
conversations of each node. What a node's subtree adds up to is found in shards: a shard
holds whole paths, gives every distinct digest a slot by a minimal perfect hash, scatters
the values into flat arrays and adds each slot to its parent's, deepest first. Every node
has its value in one shard only, so the shards' sums add up to those of the whole trie.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeledger.llm.text import WORD_PATTERN, mix
from storeledger.session import ensure_checkpoint_dir

_U = np.uint64


class NodeTable:
    """A slot from 0 to n - 1 for each of n distinct 128-bit digests, found by a minimal perfect hash.

    Each level of the hash keeps the digests that are alone at their place and passes
    the others on. Looked-up digests are compared with the stored ones, so a digest that
    was never put in gets slot -1.
    """

    def __init__(self, a: np.ndarray, b: np.ndarray):
        order = np.lexsort((b, a))
        a, b = a[order], b[order]
        new = np.append(True, (a[1:] != a[:-1]) | (b[1:] != b[:-1]))[: len(a)]
        a, b = a[new], b[new]
        self.levels: list[np.ndarray] = []
        waiting_a, waiting_b, taken = a, b, 0
        while len(waiting_a):
            size = 2 * len(waiting_a) + 1
            place = self._place(waiting_a, waiting_b, len(self.levels), size)
            alone = np.bincount(place, minlength=size) == 1
            self.levels.append(np.where(alone, taken + np.cumsum(alone) - 1, -1))
            taken += int(alone.sum())
            waiting_a, waiting_b = waiting_a[~alone[place]], waiting_b[~alone[place]]
        self.a, self.b = np.empty_like(a), np.empty_like(b)
        slots = self._find(a, b)
        self.a[slots], self.b[slots] = a, b

    @staticmethod
    def _place(a: np.ndarray, b: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(a.view(_U) + mix(b.view(_U) + _U(level))) % _U(size)).astype(np.int64)

    def _find(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        slots = np.full(len(a), -1)
        for level, table in enumerate(self.levels):
            open_ = np.flatnonzero(slots < 0)
            slots[open_] = table[self._place(a[open_], b[open_], level, len(table))]
        return slots

    def slots(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The slot of each digest, or -1."""
        if not len(self.a):
            return np.full(len(a), -1)
        slots = self._find(a, b)
        return np.where((slots >= 0) & (self.a[slots] == a) & (self.b[slots] == b), slots, -1)


def subtree_sums(columns: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Sums over the subtree of each distinct node of a shard.

    ``columns`` has one row for each node of a path, repeated ones too: its digest
    (``a``, ``b``), its parent's (``pa``, ``pb``), ``depth`` and the values to add up.
    """
    table = NodeTable(columns["a"], columns["b"])
    slot = table.slots(columns["a"], columns["b"])
    parent, depth = np.full(len(table.a), -1), np.zeros(len(table.a), dtype=np.int64)
    parent[slot], depth[slot] = table.slots(columns["pa"], columns["pb"]), columns["depth"]
    out = {"a": table.a, "b": table.b}
    order = np.argsort(-depth, kind="stable")
    levels = np.split(order, np.flatnonzero(np.diff(depth[order])) + 1)
    for name in ("saved", "leaves"):
        out[name] = np.zeros(len(table.a), dtype=np.int64)
        np.add.at(out[name], slot, columns[name])
        for level in levels:
            up = parent[level]
            np.add.at(out[name], up[up >= 0], out[name][level[up >= 0]])
    return out


class PrefixTrie(NamedTuple):
    """``nodes``: one row per node. ``paths``: one row per conversation and depth, with its node's digest (a, b)."""

    nodes: DataFrame
    paths: DataFrame


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes that each conversation passes: id, depth, digest (a, b), the parent's (pa, pb), words and last."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    own = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").alias("id"), F.lit(1).alias("level"), "turn",
        F.xxhash64(role, text).alias("x"), F.xxhash64(F.lit(1), role, text).alias("y"), F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long").alias("words"),
    )
    ids = (turns if conversations is None else conversations.select("conv_id").union(turns.select("conv_id"))).where("conv_id IS NOT NULL")
    roots = ids.select(F.col("conv_id").alias("id")).distinct().withColumn("level", F.lit(0))
    order = Window.partitionBy("id").orderBy("level", F.col("turn").asc_nulls_first(), "x", "y")
    rows = own.unionByName(roots, allowMissingColumns=True).withColumn("depth", F.row_number().over(order) - 1)
    # The digest of a path is the exclusive or of its turns' hashes, each taken with its depth.
    for name, seed in (("a", 2), ("b", 3)):
        rows = rows.withColumn(f"t{name}", F.when(F.col("depth") > 0, F.xxhash64(F.lit(seed), "depth", "x", "y")).otherwise(F.lit(0).cast("long")))
    rows = rows.select("*", F.bit_xor("ta").over(order).alias("a"), F.bit_xor("tb").over(order).alias("b"), F.lead("depth").over(order).isNull().alias("last"))
    up = [F.when(F.col("depth") > 0, F.col(name).bitwiseXOR(F.col(f"t{name}"))).alias(f"p{name}") for name in ("a", "b")]
    return rows.select("id", "depth", "a", "b", *up, F.coalesce("words", F.lit(0)).alias("words"), "last")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_rows: int = 500_000) -> PrefixTrie:
    """The trie of all distinct starts of conversations, from ``turns`` (conv_id, turn, role, text).

    Each node has its digest (``a``, ``b``), ``conv_id`` (the smallest conversation
    through it), ``depth`` (turns so far; the root has 0), ``parent_conv_id`` (null for
    the root), ``n_convs`` (conversations through it), ``n_children``, ``n_leaves``
    (childless nodes in its subtree, itself included) and ``saved_tokens``: the words
    that need no second reading if each node of the subtree is read once.

    Turns are ordered by ``turn``, null first; equal ones by their content's hash. Null
    roles and texts are empty. Turns without conv_id are left out. ``conversations``
    (conv_id) may name conversations without a turn; they end at the root. Without any
    conversation there is no node. Repeated rows are repeated turns. Other columns are
    ignored. A shard holds about ``shard_rows`` rows, but never splits a conversation.
    """
    ensure_checkpoint_dir(turns.sparkSession)
    paths = conversation_paths(turns, conversations).checkpoint()
    facts = [F.count("*").alias("n_convs"), F.min("id").alias("conv_id"), F.count_if("last").alias("ends")]
    nodes = paths.groupBy("a", "b").agg(*facts, *[F.max(c).alias(c) for c in ("depth", "pa", "pb", "words")]).checkpoint()
    # A node's value counts in the path of its smallest conversation. Other conversations add no node.
    values = nodes.select(F.col("conv_id").alias("id"), "a", "b", "pa", "pb", "depth", ((F.col("n_convs") - 1) * F.col("words")).alias("saved"), (F.col("ends") == F.col("n_convs")).cast("long").alias("leaves"))
    first = paths.join(values.select("id").distinct(), "id", "left_semi").select("id", "a", "b", "pa", "pb", "depth", F.lit(0).cast("long").alias("saved"), F.lit(0).cast("long").alias("leaves"))
    shards = max(1, -(-paths.count() // shard_rows))
    whole = [F.coalesce(c, F.lit(0).cast("long")).alias(c) if c in ("pa", "pb") else F.col(c) for c in ("a", "b", "pa", "pb", "depth", "saved", "leaves")]

    def add_up(shard: pa.Table) -> pa.Table:
        columns = {c: shard.column(c).to_numpy() for c in shard.column_names if c != "shard"}
        # The root's parent has no digest of its own; a path never leads back to the root.
        columns["pa"] = np.where(columns["depth"] > 0, columns["pa"], ~columns["a"])
        return pa.table(subtree_sums(columns))

    split = values.union(first).select(F.pmod(F.xxhash64("id"), F.lit(shards)).alias("shard"), *whole)
    sums = split.groupBy("shard").applyInArrow(add_up, "a long, b long, saved long, leaves long")
    sums = sums.groupBy("a", "b").agg(F.sum("saved").alias("saved_tokens"), F.sum("leaves").alias("n_leaves"))
    children = nodes.where("depth > 0").groupBy(F.col("pa").alias("a"), F.col("pb").alias("b")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("a").alias("pa"), F.col("b").alias("pb"), F.col("conv_id").alias("parent_conv_id"))
    found = nodes.join(sums, ["a", "b"]).join(children, ["a", "b"], "left").join(parents, ["pa", "pb"], "left")
    count = F.coalesce("n_children", F.lit(0).cast("long")).alias("n_children")
    return PrefixTrie(found.select("a", "b", "conv_id", F.col("depth").cast("long"), "parent_conv_id", "n_convs", count, "n_leaves", "saved_tokens"), paths)


def hashed_ends(paths: DataFrame) -> DataFrame:
    """(a, b, ends_sha256): SHA-256 of the ascending ids of the conversations that end at a node, joined by commas.

    Ids are joined in stretches of 65,536 numbers; a node's stretches then pass through
    one hash in order, so even a node where very many conversations end needs no memory.
    """
    ends = paths.where("last").groupBy("a", "b", F.shiftright("id", 16).alias("stretch"))
    parts = ends.agg(F.array_join(F.transform(F.sort_array(F.collect_list("id")), lambda x: x.cast("string")), ",").alias("ids"))

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            out = []
            for a, b, ids in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "ids"))):
                if (a, b) != node:
                    out += [(*node, state.hexdigest())] if node else []
                    node, state = (a, b), hashlib.sha256(ids.encode())
                else:
                    state.update(f",{ids}".encode())
            yield _rows(out)
        yield _rows([(*node, state.hexdigest())] if node else [])

    return parts.repartition("a", "b").sortWithinPartitions("a", "b", "stretch").mapInArrow(stream, "a long, b long, ends_sha256 string")


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[]] * 3
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()))], ["a", "b", "ends_sha256"])
