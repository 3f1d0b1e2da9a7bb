"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); a component is named by its smallest node.

    Alternates two steps until nothing changes: each node links its larger neighbours,
    then its smaller ones, to the smallest neighbour. The links shrink to one star for
    each component in few steps, whatever the shape of the graph. Minima are combined
    before the shuffle and joined back, so a node with very many links is no hot spot.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    a, b = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    stars = edges.where("a != b").select(a, b).distinct().checkpoint()
    before = None
    while True:
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("x"))
        stars = small.select("x.a", "x.b").where("a != b").distinct().checkpoint()
        # The set of links is compared by its size and a sum of hashes.
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
