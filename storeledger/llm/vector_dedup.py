"""Near-duplicate vectors through product quantisation.

Coarse centres split the unit vectors into inverted lists. Within a list, what is left
of a vector after its centre is coded by the nearest codeword in each of several
subspaces. A vector visits the lists of its nearest centres, estimates its cosine to
every code there by adding up table entries, and measures the exact cosine wherever
the estimate and the code's known error leave a link possible, so that coding loses none.
The more lists there are, the more of them a vector visits. A link that only one of its
two vectors comes across counts for both.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.llm.graph import connected_components
from storeledger.llm.vectors import compare_blocks, k_means, matrix, sample_vectors, usable_vectors
from storeledger.session import ensure_checkpoint_dir


@dataclass
class Quantiser:
    """Coarse centres and, for each subspace, its codewords."""

    centres: np.ndarray
    books: list[np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int, subspaces: int = 8, codewords: int = 256) -> Quantiser:
        centres = k_means(sample, lists)
        rest = sample - centres[cls.nearest(centres, sample, 1)[:, 0]]
        return cls(centres, [k_means(part, codewords, rounds=6) for part in np.array_split(rest, min(subspaces, sample.shape[1]), axis=1)])

    @staticmethod
    def nearest(centres: np.ndarray, points: np.ndarray, n: int) -> np.ndarray:
        gaps = (centres**2).sum(1) - 2 * points @ centres.T
        return np.argsort(gaps, axis=1, kind="stable")[:, :n]

    def encode(self, points: np.ndarray, homes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes, and the distance between each point and what its code stands for."""
        rest, at, codes, error = points - self.centres[homes], 0, [], 0.0
        for book in self.books:
            part = rest[:, at : at + book.shape[1]]
            code = self.nearest(book, part, 1)[:, 0]
            error = error + ((part - book[code]) ** 2).sum(1)
            codes.append(code)
            at += book.shape[1]
        return np.stack(codes, axis=1), np.sqrt(error)

    def estimates(self, points: np.ndarray, part: int, codes: np.ndarray) -> np.ndarray:
        """Inner products of points with coded vectors of one list, from tables by subspace and codeword."""
        total, at = (points @ self.centres[part])[:, None], 0
        for book, code in zip(self.books, codes.T, strict=True):
            total = total + (points[:, at : at + book.shape[1]] @ book.T)[:, code]
            at += book.shape[1]
        return total


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest node that each of ``n`` nodes reaches over the links (a, b)."""
    root = np.arange(n)
    while True:
        least = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], least)
        np.minimum.at(new, root[b], least)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def near_duplicates(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = 0.9, visits: int | None = None, max_lists: int = 1024, sample_size: int = 32_768) -> DataFrame:
    """Links between vectors whose cosine is at least ``cosine``, counted and followed.

    One row for each row of ``vectors``: ``id_col``, ``n_links`` (other rows linked
    directly), ``component_id`` (smallest id reachable over links) and ``kept`` (whether
    that is the row itself). Vectors that are null, zero or hold null or non-finite
    components link with nothing, nor do vectors of different lengths. Equal vectors are
    compared once. The quantiser is fitted on at most ``sample_size`` vectors; every
    vector is coded and visits the ``visits`` nearest lists: by default an eighth of all
    lists, and 24 at least.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = usable_vectors(vectors, id_col, vector_col)
    id_type = rows.schema["id"].dataType.simpleString()
    # Single-precision components travel as such.
    kind = "array<float>" if vectors.schema[vector_col].dataType.simpleString() == "array<float>" else "array<double>"
    # One row for each distinct vector, named by its smallest id.
    groups = rows.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    lengths = groups.groupBy(F.size("vector").alias("length")).count().collect()
    links = edges = None
    for length, n in sorted(map(tuple, lengths)):
        found = _search(groups.where(F.size("vector") == length), n, id_type, kind, cosine, visits, max_lists, sample_size).checkpoint()
        mine = found.where("links IS NOT NULL").select("id", "links")
        stars = found.where("links IS NULL").select(F.col("id").alias("a"), F.col("root").alias("b"))
        links, edges = (mine, stars) if links is None else (links.union(mine), edges.union(stars))
    every = vectors.select(vectors[id_col].alias("row_id"))
    if links is None:
        return every.select(F.col("row_id").alias(id_col), F.lit(0).cast("long").alias("n_links"), F.col("row_id").cast("long").alias("component_id"), F.lit(True).alias("kept"))
    links = links.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(edges)
    named = groups.join(links, "id", "left").join(components.withColumnRenamed("node", "id"), "id", "left")
    named = named.select("vector", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"), F.coalesce("component", "id").alias("component"))
    by_row = rows.join(named, "vector").select("id", "links", "component").dropDuplicates(["id"])
    out = every.join(by_row, every["row_id"] == by_row["id"], "left")
    component = F.coalesce("component", "row_id")
    kept = F.coalesce(component == F.col("row_id"), F.lit(True))
    return out.select(F.col("row_id").alias(id_col), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.cast("long").alias("component_id"), kept.alias("kept"))


def _search(groups: DataFrame, n: int, id_type: str, kind: str, cosine: float, visits: int | None, max_lists: int, sample_size: int) -> DataFrame:
    """(id, links, null) for the copies linked in each visited block, and (id, null, root) for links that connect."""
    sample = sample_vectors(groups, sample_size)
    sample = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    fitted = groups.sparkSession.sparkContext.broadcast(Quantiser.fit(sample, max(1, min(max_lists, n // 256, len(sample)))))
    visits = visits or max(24, -(-len(fitted.value.centres) // 8))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        quantiser = fitted.value
        for batch in batches:
            if not batch.num_rows:
                continue
            points = matrix(batch.column("vector")).astype(np.float64)
            unit = points / np.linalg.norm(points, axis=1, keepdims=True)
            visited = quantiser.nearest(quantiser.centres, unit, visits)
            code, error = quantiser.encode(unit, visited[:, 0])
            codes = pa.array([c.tobytes() for c in code.astype(np.uint8)], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(visited.astype(np.int32))), codes, pa.array(error)], [*batch.schema.names, "visited", "code", "error"])

    # Kept, so that both sides of a link see the same visits.
    dealt = groups.select("id", "copies", F.col("vector").cast(kind).alias("vector"))
    dealt = dealt.mapInArrow(deal, f"id {id_type}, copies long, vector {kind}, visited array<int>, code binary, error double").checkpoint()
    members = dealt.select(F.col("visited")[0].alias("part"), "id", "copies", "vector", "visited", "code", "error")
    home, none = F.slice("visited", 1, 1).alias("visited"), F.lit(None)
    visitors = dealt.select(F.explode("visited").alias("part"), "id", "copies", "vector", home, none.cast("binary").alias("code"), none.cast("double").alias("error"))

    def compare(members: pa.Table, visitors: pa.Table) -> pa.Table:
        near, points = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in (matrix(t["vector"]).astype(np.float64) for t in (members, visitors)))
        codes = np.frombuffer(b"".join(members["code"].to_pylist()), dtype=np.uint8).reshape(len(near), -1)
        ids, own = members["id"].to_numpy(), visitors["id"].to_numpy()
        possible = fitted.value.estimates(points, members["part"][0].as_py(), codes) >= cosine - 1e-9 - members["error"].to_numpy()
        possible &= ids != own[:, None]
        a, b = [], []
        for lo in range(0, len(points), 64):
            q, m = np.nonzero(possible[lo : lo + 64])
            linked = np.einsum("ij,ij->i", points[lo + q], near[m]) >= cosine
            a.append(lo + q[linked])
            b.append(m[linked])
        a, b = np.concatenate(a), np.concatenate(b)
        copies = np.bincount(a, members["copies"].to_numpy()[b], minlength=len(own)).astype(np.int64)
        # Members that do not visit the visitor's list in turn get their share of the link here.
        unmet = ~(matrix(members["visited"])[b] == matrix(visitors["visited"])[a]).any(axis=1)
        returned = np.bincount(b[unmet], visitors["copies"].to_numpy()[a[unmet]], minlength=len(ids)).astype(np.int64)
        nodes = np.unique(np.concatenate([own[a], ids[b]]))
        roots = nodes[_roots(len(nodes), np.searchsorted(nodes, own[a]), np.searchsorted(nodes, ids[b]))]
        linked, links, moved = np.concatenate([own, ids]), np.concatenate([copies, returned]), nodes != roots
        linked, links = linked[links > 0], links[links > 0]
        none = pa.nulls(len(links), members["id"].type)
        return pa.table({
            "id": pa.concat_arrays([pa.array(linked, members["id"].type), pa.array(nodes[moved], members["id"].type)]),
            "links": pa.concat_arrays([pa.array(links), pa.nulls(int(moved.sum()), pa.int64())]),
            "root": pa.concat_arrays([none, pa.array(roots[moved], members["id"].type)]),
        })

    return compare_blocks(members, visitors, compare, f"id {id_type}, links long, root {id_type}")
