"""Shared steps of the vector operators: usable vectors, samples, k-means and blockwise comparison."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector) of the rows that can be compared: not null, not all zero, every component finite."""
    vector = vectors[vector_col].cast("array<double>")
    rows = vectors.select(vectors[id_col].alias("id"), vector.alias("vector")).where("id IS NOT NULL AND vector IS NOT NULL")
    finite = F.forall("vector", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) != float("inf")), F.lit(False)))
    return rows.where(finite & F.exists("vector", lambda x: x != 0))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The rows of a list column as a matrix; all must have one length."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def sample_vectors(rows: DataFrame, n: int) -> np.ndarray:
    """Up to ``n`` vectors, those with the smallest hashed ids, so that reruns take the same ones."""
    found = rows.orderBy(F.xxhash64("id"), "id").limit(n).select("vector").toArrow()["vector"]
    return matrix(found) if len(found) else np.zeros((0, 1))


def k_means(points: np.ndarray, k: int, rounds: int = 8, seed: int = 0) -> np.ndarray:
    """``k`` centres (or as many as there are points); empty clusters restart at the worst-served points."""
    rng = np.random.default_rng(seed)
    centres = points[rng.choice(len(points), min(k, len(points)), replace=False)].copy()
    for _ in range(rounds):
        gap = (centres**2).sum(1) - 2 * points @ centres.T
        home = gap.argmin(1)
        order = np.argsort(home, kind="stable")
        used, first = np.unique(home[order], return_index=True)
        centres[used] = np.add.reduceat(points[order], first) / np.diff(np.append(first, len(points)))[:, None]
        empty = np.setdiff1d(np.arange(len(centres)), used)
        worst = np.argsort(-(gap.min(1) + (points**2).sum(1)))[: len(empty)]
        centres[empty] = points[worst]
    return centres


def compare_blocks(members: DataFrame, queries: DataFrame, compare: Callable[[pa.Table, pa.Table], pa.Table], schema: str, size: int = 2048) -> DataFrame:
    """Run ``compare(members, queries)`` for all rows that share a ``part``, in blocks of about ``size`` rows each.

    Both frames have the same columns, among them ``part`` (an int of bounded range)
    and ``id``. A large part becomes several blocks on either side, and each pair of
    blocks is a task's group of its own, so no group grows with the input.
    """
    spark = members.sparkSession
    counts = {}
    for role, rows in (("members", members), ("queries", queries)):
        for part, n in rows.groupBy("part").count().collect():
            counts.setdefault(part, {"members": 0, "queries": 0})[role] = -(-n // size)
    plan = [(part, n["members"], n["queries"]) for part, n in counts.items() if n["members"] and n["queries"]]
    plan = F.broadcast(spark.createDataFrame(plan, "part int, m_blocks int, q_blocks int"))

    def dealt(rows: DataFrame, role: str, own: str, other: str) -> DataFrame:
        block = F.pmod(F.xxhash64("id"), F.col(own)).cast("int").alias(own)
        copies = F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other)
        return rows.join(plan, "part").select(*rows.columns, F.lit(role == "members").alias("member"), block, copies)

    both = dealt(members, "members", "m_blocks", "q_blocks").unionByName(dealt(queries, "queries", "q_blocks", "m_blocks"))
    empty = spark.createDataFrame([], schema)
    names = empty.columns

    def run(rows: pa.Table) -> pa.Table:
        is_member = rows["member"]
        return compare(rows.filter(is_member), rows.filter(pa.compute.invert(is_member))).select(names)

    return both.groupBy("part", "m_blocks", "q_blocks").applyInArrow(run, schema)
