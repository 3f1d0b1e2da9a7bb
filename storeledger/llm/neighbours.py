"""Nearest neighbours through learned partitions.

On a bounded sample, a graph joins each vector with its nearest neighbours, and the
graph is cut into parts of equal size with few edges between them. A small neural
classifier learns to tell in which parts a vector's neighbours lie. It then assigns
every vector to its most probable part and sends each query to as many probable parts
as the sample needs for the wanted recall; distances there are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeledger.llm.vectors import compare_blocks, matrix, sample_vectors, usable_vectors

# Parts hold about so many vectors, until there are as many parts as allowed.
_PART_ROWS = 128


def neighbour_graph(points: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` nearest other points of each point."""
    gaps = (points**2).sum(1) - 2 * points @ points.T
    np.fill_diagonal(gaps, np.inf)
    return np.argpartition(gaps, k - 1, axis=1)[:, :k]


def balanced_parts(graph: np.ndarray, points: np.ndarray, parts: int, slack: float = 1.05, rounds: int = 10, seed: int = 0) -> np.ndarray:
    """A part for each node: none has more than ``slack`` times its share, and few edges cross."""
    rng = np.random.default_rng(seed)
    part = np.empty(len(points), dtype=np.int64)
    # Start from repeated halving along the widest of a few random directions.
    groups = [(np.arange(len(points)), 0, parts)]
    while groups:
        nodes, first, n = groups.pop()
        if n == 1:
            part[nodes] = first
            continue
        along = points[nodes] @ rng.standard_normal((points.shape[1], 16))
        order = nodes[np.argsort(along[:, along.var(0).argmax()], kind="stable")]
        cut = len(order) * (n // 2) // n
        groups += [(order[:cut], first, n // 2), (order[cut:], first + n // 2, n - n // 2)]
    # Then nodes move to where most of their neighbours are, as long as there is room.
    room = np.full(parts, int(np.ceil(slack * len(points) / parts))) - np.bincount(part, minlength=parts)
    near = [[] for _ in points]
    for a, row in enumerate(graph.tolist()):
        near[a] += row
        for b in row:
            near[b].append(a)
    for _ in range(rounds):
        moved = 0
        for a in rng.permutation(len(points)):
            votes = np.bincount(part[near[a]], minlength=parts)
            votes[(room <= 0) & (np.arange(parts) != part[a])] = -1
            best = int(votes.argmax())
            if votes[best] > votes[part[a]]:
                room[part[a]] += 1
                room[best] -= 1
                part[a] = best
                moved += 1
        if moved < len(points) / 200:
            break
    return part


class Router:
    """A classifier with one hidden layer that gives the probability of each part."""

    def __init__(self, points: np.ndarray, wanted: np.ndarray, hidden: int = 128, epochs: int = 30, rate: float = 0.3, seed: int = 0):
        """``wanted[i]`` is the distribution over parts that point i should get."""
        rng = np.random.default_rng(seed)
        self.centre, self.scale = points.mean(0), points.std() + 1e-12
        x = (points - self.centre) / self.scale
        self.first = rng.standard_normal((x.shape[1], hidden)) / np.sqrt(x.shape[1])
        self.second, self.bias = np.zeros((hidden, wanted.shape[1])), np.zeros(wanted.shape[1])
        for epoch in range(epochs):
            for rows in np.array_split(rng.permutation(len(x)), max(1, len(x) // 64)):
                active = np.maximum(x[rows] @ self.first, 0)
                error = (self._softmax(active @ self.second + self.bias) - wanted[rows]) / len(rows)
                step = rate * (1 - epoch / epochs)
                back = (error @ self.second.T) * (active > 0)
                self.second -= step * active.T @ error
                self.bias -= step * error.sum(0)
                self.first -= step * x[rows].T @ back

    @staticmethod
    def _softmax(x: np.ndarray) -> np.ndarray:
        e = np.exp(x - x.max(1, keepdims=True))
        return e / e.sum(1, keepdims=True)

    def ranked(self, points: np.ndarray) -> np.ndarray:
        """Parts of each point, most probable first."""
        active = np.maximum((points - self.centre) / self.scale @ self.first, 0)
        return np.argsort(-(active @ self.second + self.bias), axis=1, kind="stable")


def fit_router(sample: np.ndarray, parts: int, k: int, recall: float) -> tuple[Router, int]:
    """A router, and how many parts a query must visit to meet ``recall`` of the neighbours of points that it has not seen."""
    k = min(k, len(sample) - 1)
    graph = neighbour_graph(sample, k)
    part = balanced_parts(graph, sample, parts)
    votes = np.eye(parts)[part]
    wanted = (votes + votes[graph].sum(1)) / (k + 1)
    seen = np.arange(len(sample)) % 5 != 0
    router = Router(sample[seen], wanted[seen])
    ranked = router.ranked(sample)
    place = np.argsort(ranked, axis=1)  # place[i, p]: when point i visits part p
    visits = np.take_along_axis(place[~seen], ranked[:, 0][graph[~seen]], axis=1)
    return router, int(np.quantile(visits, recall, method="higher")) + 1


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding", recall: float = 0.97, max_parts: int = 32, sample_size: int = 4096) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` for each row of ``queries`` by Euclidean distance.

    Returns query_id, rank (from 1), vec_id and score (the distance in double
    precision), ties to the smaller id. A row is no neighbour of its own id. Vectors
    that are null, zero or hold null or non-finite components take no part. Vectors of
    different lengths are never compared; each length has its own index, or none if it
    has few vectors. A router is fitted on at most ``sample_size`` vectors; every vector
    is indexed. ``recall`` is the share of neighbours that the visited
    parts must cover on points kept out of the fit.
    """
    rows, asked = usable_vectors(vectors, id_col, vector_col), usable_vectors(queries, id_col, vector_col)
    schema = f"query_id {rows.schema['id'].dataType.simpleString()}, vec_id {rows.schema['id'].dataType.simpleString()}, score double"
    routers: dict[int, tuple[Router, int]] = {}
    for length, count in rows.groupBy(F.size("vector")).count().where(F.col("count") >= 2 * _PART_ROWS).collect():
        sample = sample_vectors(rows.where(F.size("vector") == length), sample_size)
        parts = min(max_parts, count // _PART_ROWS, len(sample) // 16)
        if parts > 1:
            routers[length] = fit_router(sample, parts, k, recall)
    fitted = vectors.sparkSession.sparkContext.broadcast(routers)

    def route(visits_all: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                lengths = pc.list_value_length(batch.column("vector")).to_numpy(zero_copy_only=False)
                for length in np.unique(lengths).tolist():
                    rows = np.flatnonzero(lengths == length)
                    ids, points = (batch.column(c).take(pa.array(rows)) for c in ("id", "vector"))
                    visited = np.zeros((len(rows), 1), dtype=np.int64)
                    if length in fitted.value:
                        router, visits = fitted.value[length]
                        visited = router.ranked(matrix(points))[:, : visits if visits_all else 1]
                    at = pa.array(np.repeat(np.arange(len(rows)), visited.shape[1]))
                    # Parts of different lengths have different numbers.
                    yield pa.RecordBatch.from_arrays([pa.array(visited.ravel() + length * max_parts, pa.int32()), ids.take(at), points.take(at)], ["part", "id", "vector"])

        return run

    routed = f"part int, id {rows.schema['id'].dataType.simpleString()}, vector array<double>"

    def compare(members: pa.Table, asking: pa.Table) -> pa.Table:
        near, points, found = matrix(members["vector"]), matrix(asking["vector"]), []
        ids, own = members["id"].to_numpy(), asking["id"].to_numpy()
        order = np.argsort(ids, kind="stable")
        near, ids, squares = near[order], ids[order], (near[order] ** 2).sum(1)
        for i, point in enumerate(points):
            gaps = squares - 2 * near @ point
            gaps[ids == own[i]] = np.inf
            # Everything that rounding could bring among the first k is measured exactly.
            last = np.partition(gaps, k - 1)[k - 1] if len(gaps) > k else np.inf
            close = np.flatnonzero((gaps <= last + 1e-9 * (squares.max() + point @ point)) & (gaps < np.inf))
            exact = np.sqrt(((near[close] - point) ** 2).sum(1))
            best = np.argsort(exact, kind="stable")[:k]
            found.append((np.full(len(best), own[i]), ids[close[best]], exact[best]))
        columns = [np.concatenate(x) for x in zip(*found)] if found else [own[:0], ids[:0], np.zeros(0)]
        return pa.table({"query_id": pa.array(columns[0], asking["id"].type), "vec_id": pa.array(columns[1], members["id"].type), "score": columns[2]})

    found = compare_blocks(rows.mapInArrow(route(False), routed), asked.mapInArrow(route(True), routed), compare, schema)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
