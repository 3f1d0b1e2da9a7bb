"""Mix documents of several sources to target weights.

A document may belong to more than one source. Documents with the same memberships
form a group, and a min-cost flow decides how many words of each group go towards
the quota of each of its sources: reading a group once is free, every further pass
over it costs more than the one before, so repetition is spread as thinly as the
quotas allow. Within a group, a seeded hash of the id picks the documents that the
last, partial pass takes. Only sums by group reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeledger.llm.text import WORD_PATTERN
from storeledger.session import ensure_checkpoint_dir

_BUCKETS = 12


def word_count(text: Column) -> Column:
    """Words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sizes: dict[str, int], weights: Sequence[float], share: float, most: float) -> dict[str, float]:
    """Words wanted of each source.

    Sources in code-point order take ``weights`` in turn and divide ``share`` times
    all words by them. No target exceeds ``most`` times its source; what is cut off
    goes to the other sources by weight until nothing is above.
    """
    weight = {source: weights[i % len(weights)] for i, source in enumerate(sorted(sizes))}
    left, free, targets = share * sum(sizes.values()), set(sizes), {}
    while free:
        unit = left / sum(weight[s] for s in free)
        full = {s for s in free if unit * weight[s] >= most * sizes[s]}
        if not full:
            return targets | {s: unit * weight[s] for s in free}
        targets |= {s: float(most * sizes[s]) for s in full}
        left -= sum(most * sizes[s] for s in full)
        free -= full
    return targets


def route(groups: dict[tuple[str, ...], int], quotas: dict[str, float], passes: int) -> dict[tuple[tuple[str, ...], str], int]:
    """Words that each group gives to each of its sources: a flow that fills the quotas with as little repetition as possible.

    The p-th pass over a group costs p for each word (0 for the first), up to ``passes``.
    """
    nodes = {name: i for i, name in enumerate(["from", "to", *(("group", g) for g in groups), *(("source", s) for s in quotas)])}
    edges: list[list[int]] = []  # [start, end, room, cost]; the reverse of edge e is e ^ 1
    leaving: list[list[int]] = [[] for _ in nodes]

    def connect(a, b, room: int, cost: int) -> int:
        for start, end, r, c in ((nodes[a], nodes[b], room, cost), (nodes[b], nodes[a], 0, -cost)):
            leaving[start].append(len(edges))
            edges.append([start, end, r, c])
        return len(edges) - 2

    taken = {}
    for group, size in groups.items():
        for p in range(passes):
            connect("from", ("group", group), size, p)
        for source in group:
            taken[group, source] = connect(("group", group), ("source", source), passes * size, 0)
    for source, quota in quotas.items():
        connect(("source", source), "to", round(quota), 0)
    while True:
        cost, through, queue = {0: 0}, {}, [0]
        for node in queue:  # cheapest way with room left, by repeated relaxation
            for e in leaving[node]:
                _, end, room, price = edges[e]
                if room > 0 and cost[node] + price < cost.get(end, float("inf")):
                    cost[end], through[end] = cost[node] + price, e
                    queue.append(end)
        if 1 not in cost:
            return {key: edges[e ^ 1][2] for key, e in taken.items() if edges[e ^ 1][2]}
        path, node = [], 1
        while node:
            path.append(through[node])
            node = edges[through[node]][0]
        amount = min(edges[e][2] for e in path)
        for e in path:
            edges[e][2] -= amount
            edges[e ^ 1][2] += amount


@dataclass
class Mix:
    """``documents``: the input with ``mix_size`` (words) and ``mix_copies`` added; sizes and targets by source; ``flows`` by (group, source)."""

    documents: DataFrame
    sizes: dict[str, int]
    targets: dict[str, float]
    flows: dict[tuple[tuple[str, ...], str], int]


def source_key(source: Column) -> Column:
    """A source's name with a sign before it that sorts null after all names."""
    return F.coalesce(F.concat(F.lit("0"), source.cast("string")), F.lit("1"))


def mix_sources(docs: DataFrame, sources: Column, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: int = 2, seed: int = 0, id_col: str = "doc_id", text_col: str = "text", max_groups: int = 10_000) -> Mix:
    """Choose how often the mix takes each document: 0 to ``most`` times.

    ``sources`` is an array of :func:`source_key` values over ``docs``. Whole
    documents are taken: a cut in the seeded order and a few exchanged documents bring
    each group's words near to its flow. Rows with equal ids go together.
    Null texts have no words. Columns of ``docs`` called like the results are replaced. Raises ValueError above ``max_groups`` different
    memberships, since the flow is solved on the driver.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.drop("mix_group", "mix_full", "mix_cut", "mix_swaps", "mix_size", "mix_copies")
    order = F.xxhash64(docs[id_col], F.lit(seed))
    group = F.array_sort(F.array_distinct(sources))
    rows = docs.select(group.alias("group"), order.alias("u"), word_count(docs[text_col]).alias("size")).groupBy("group", "u").agg(F.sum("size").alias("size")).checkpoint()
    totals = rows.groupBy("group").agg(F.sum("size").alias("size")).limit(max_groups + 1).collect()
    if len(totals) > max_groups:
        raise ValueError(f"documents belong to more than {max_groups} different sets of sources")
    groups = {tuple(r["group"]): r["size"] for r in totals}
    sizes: dict[str, int] = {}
    for members, size in groups.items():
        for source in members:
            sizes[source] = sizes.get(source, 0) + size
    targets = source_targets(sizes, weights, share, most)
    flows = route(groups, targets, most)
    wanted = dict.fromkeys(groups, 0)
    for (members, _), words in flows.items():
        wanted[members] += words
    full = {g: min(wanted[g] // size, most) if size else 0 for g, size in groups.items()}
    rest = {g: wanted[g] - full[g] * groups[g] for g in groups}
    cuts = _cuts(rows, rest)
    rules = [(list(g), full[g], *cuts.get(g, (None, []))) for g in groups]
    rules = docs.sparkSession.createDataFrame(rules, "mix_group array<string>, mix_full int, mix_cut long, mix_swaps array<long>")
    extra = F.coalesce(order <= F.col("mix_cut"), F.lit(False)) != F.coalesce(F.array_contains("mix_swaps", order), F.lit(False))
    own = [docs[c] for c in docs.columns]
    chosen = docs.join(F.broadcast(rules), group == F.col("mix_group"), "left").select(*own, word_count(docs[text_col]).alias("mix_size"), (F.coalesce("mix_full", F.lit(0)) + extra.cast("int")).alias("mix_copies"))
    return Mix(chosen, sizes, targets, flows)


def _cuts(rows: DataFrame, rest: dict[tuple[str, ...], int], exchanges: int = 8) -> dict[tuple[str, ...], tuple[int, list[int]]]:
    """For each group, the last hash of the partial pass, and the documents to exchange so that its words come near to ``rest``."""
    spark = rows.sparkSession
    wanted = spark.createDataFrame([(list(g), r) for g, r in rest.items() if r], "group array<string>, rest long")
    rows = rows.join(F.broadcast(wanted), "group")
    # The bucket of hashes in which the cut falls, then the cut within that bucket alone.
    bucket = F.shiftright("u", 64 - _BUCKETS)
    by_bucket = rows.groupBy("group", "rest", bucket.alias("bucket")).agg(F.sum("size").alias("size"))
    upto = F.sum("size").over(Window.partitionBy("group").orderBy("bucket"))
    edge = by_bucket.withColumn("before", upto - F.col("size")).where("before < rest and rest <= before + size").select("group", "bucket", "before")
    inside = rows.withColumn("bucket", bucket).join(F.broadcast(edge), ["group", "bucket"])
    upto = F.col("before") + F.sum("size").over(Window.partitionBy("group").orderBy("u"))
    inside = inside.withColumn("upto", upto).where(F.col("upto") - F.col("size") / 2 <= F.col("rest"))
    found = inside.groupBy("group").agg(F.max("u").alias("cut"), F.max("upto").alias("sum"))
    found = edge.join(found, "group", "left").select("group", F.coalesce("cut", F.shiftleft("bucket", 64 - _BUCKETS) - 1).alias("cut"), F.coalesce("sum", "before").alias("sum"))
    state = {tuple(r["group"]): (r["cut"], r["sum"], []) for r in found.collect()}
    for _ in range(exchanges):
        # Groups that are off by more than a thousandth exchange the document that helps most.
        open_ = [(list(g), cut, total, swaps) for g, (cut, total, swaps) in state.items() if abs(rest[g] - total) > rest[g] / 1000]
        if not open_:
            break
        cuts = spark.createDataFrame(open_, "group array<string>, cut long, sum long, swaps array<long>")
        change = F.when((F.col("u") <= F.col("cut")) != F.array_contains("swaps", F.col("u")), -F.col("size")).otherwise(F.col("size"))
        gap = F.abs(F.col("rest") - F.col("sum") - change)
        better = rows.join(F.broadcast(cuts), "group").where(gap < F.abs(F.col("rest") - F.col("sum")))
        better = better.groupBy("group").agg(F.min(F.struct(gap.alias("gap"), "u", change.alias("change"))).alias("best")).collect()
        if not better:
            break
        for row in better:
            cut, total, swaps = state[tuple(row["group"])]
            state[tuple(row["group"])] = (cut, total + row["best"]["change"], sorted({*swaps} ^ {row["best"]["u"]}))
    return {g: (cut, swaps) for g, (cut, _, swaps) in state.items()}
