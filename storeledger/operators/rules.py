"""Resolve date-ranged promotion rules to the value in force on a day.

Rules may overlap. Reports take the *first* matching entry of a rule file
(smallest ``seq``); the rule editor shows the *last* one (greatest ``seq``).
Both are resolved here over distinct ``(product_id, day)`` keys, so however
many order lines a product has, each rule is matched once per product-day and
overlapping intervals can never multiply report rows.
"""

from __future__ import annotations

import heapq
import itertools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REWARD_FILE = "rewards"
SEED_FILE = "purchases"


def _pick(rule_file: str, precedence: str):
    """Value of the first (or last) matching rule of ``rule_file``; 0 when none."""
    candidate = F.when(F.col("rule_file") == rule_file, F.struct("seq", "value"))
    chosen = F.min(candidate) if precedence == "first" else F.max(candidate)
    return F.coalesce(chosen["value"], F.lit(0).cast("bigint"))


def resolve_rule_values(
    keys: DataFrame, rules: DataFrame, day_col: str = "report_date", precedence: str = "first", scope=()
) -> DataFrame:
    """Reward and seed count in force for each ``(product_id, day)`` of ``keys``.

    ``rules`` has ``rule_file``, ``seq``, ``product_id``, ``start_date``,
    ``end_date``, ``value``; both ends are inclusive. The join is an equi-join
    on ``product_id`` with the date range as a residual condition; the
    aggregation afterwards is keyed by product and day, so partial aggregation
    spreads a product with many days over many tasks. ``scope`` names columns
    that keep independent rule files apart.
    """
    if precedence not in ("first", "last"):
        raise ValueError("precedence must be 'first' or 'last'")
    owner = [*scope, "product_id"]
    k = keys.select(*owner, day_col).distinct().alias("k")
    r = rules.select("rule_file", "seq", *owner, "start_date", "end_date", "value").alias("r")
    cond = F.col(f"k.{day_col}").between(F.col("r.start_date"), F.col("r.end_date"))
    for c in owner:
        cond &= F.col(f"k.{c}") == F.col(f"r.{c}")
    joined = k.join(r, cond, "left").select(
        *[F.col(f"k.{c}").alias(c) for c in owner],
        F.col(f"k.{day_col}").alias(day_col),
        "r.rule_file",
        "r.seq",
        "r.value",
    )
    return joined.groupBy(*owner, day_col).agg(
        _pick(REWARD_FILE, precedence).alias("reward"),
        _pick(SEED_FILE, precedence).alias("seed_count"),
    )


def first_rule_segments(rules: Iterator[tuple[int, int, tuple]]) -> Iterator[tuple[int, int, tuple]]:
    """Cut overlapping rules into segments that do not overlap, the least rule first.

    ``rules`` are (start, end, rule), numbered days, both included, in order of their start. A
    sweep over the days keeps the rules that hold at the moment; of these, the one with
    the least ``rule`` counts. Rules that can never count again are dropped early.
    """
    active: list[tuple[tuple, int]] = []
    at = 0  # the first day that is not settled yet, while a rule holds

    def settle(until: int | None) -> Iterator[tuple[int, int, tuple]]:
        """Segments before ``until``, or all that are left."""
        nonlocal at
        while active and (until is None or at < until):
            rule, end = active[0]
            if end < at:
                heapq.heappop(active)
                continue
            stop = end if until is None or end < until else until - 1
            yield at, stop, rule
            at = stop + 1
        while active and active[0][1] < at:
            heapq.heappop(active)

    for start, end, rule in rules:
        if end < start:
            continue
        yield from settle(start)
        if not active:
            at = start
        if not active or rule < active[0][0] or end > active[0][1]:
            heapq.heappush(active, (rule, end))
    yield from settle(None)


def rule_segments(rules: DataFrame, scope=()) -> DataFrame:
    """The rules in force by day, as ranges that never overlap.

    For every rule file and product, each row is a range of days on which one entry
    counts (the smallest ``seq``, then ``entry_id``), with that entry's columns. A
    lookup by day thus finds one row at most, however many entries overlap. Products
    are swept one after the other in each task; only entries that hold at the same time
    are in memory together.
    """
    keys, payload = [*scope, "rule_file", "product_id"], [c for c in rules.columns if c not in (*scope, "rule_file", "product_id", "start_date", "end_date", "seq", "entry_id")]
    order = [*keys, "start_date", "end_date", "seq", "entry_id", *payload]
    rows = rules.select(*[F.unix_date(c).alias(c) if c in ("start_date", "end_date") else F.col(c) for c in order])
    names = ["start_date", "end_date", "seq", "entry_id", *payload]

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = None

        def entries() -> Iterator[tuple[tuple, tuple]]:
            nonlocal schema
            for batch in batches:
                schema = batch.schema
                for row in zip(*(column.to_pylist() for column in batch.columns)):
                    yield row[: len(keys)], row[len(keys) :]

        found: list[tuple] = []
        for key, group in itertools.groupby(entries(), key=lambda row: row[0]):
            for start, end, rule in first_rule_segments((r[0], r[1], r[2:]) for _, r in group):
                found.append((*key, start, end, *rule))
                if len(found) >= 10_000:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), schema)], schema=schema)
                    found = []
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), schema)], schema=schema)

    cut = rows.repartition(*keys).sortWithinPartitions(*keys, *names[:4]).mapInArrow(sweep, rows.schema)
    return cut.withColumns({c: F.date_from_unix_date(c) for c in ("start_date", "end_date")})


def with_rule_ranges(df: DataFrame, ranges: dict[str, DataFrame], day_col: str = "report_date", scope=()) -> DataFrame:
    """``df`` with each rule file's value for its product and day; null where no rule holds.

    ``ranges`` names a value column for each file's ranges of days (``start_date``,
    ``end_date``, ``value``), which must not overlap, see :func:`rule_segments`. So every
    row meets one range at most, and ``df`` stays where it is if the ranges are broadcast.
    """
    for name, held in ranges.items():
        owner = [*scope, "product_id"]
        held = held.select(*[F.col(c).alias(f"rule_{c}") for c in owner], "start_date", "end_date", F.col("value").alias(name))
        inside = F.col(day_col).between(F.col("start_date"), F.col("end_date"))
        for c in owner:
            inside &= F.col(c) == F.col(f"rule_{c}")
        df = df.join(held, inside, "left").drop(*[f"rule_{c}" for c in owner], "start_date", "end_date")
    return df


def rule_values_as_of(keys: DataFrame, rules: DataFrame) -> DataFrame:
    """Rule values for each product and day as they stood at a time, and as they stand now.

    ``keys`` has ``product_id``, ``report_date``, ``as_of`` and further columns, which
    are kept; ``rules`` also has ``saved_at``. Adds ``reward`` and ``seed_count`` (now)
    and ``old_reward`` and ``old_seed_count`` (from entries saved by ``as_of``).

    Where the entry that counts now was saved in time, it counted then, too: fewer
    entries cannot put another one before it. Only the other product-days are looked up
    among the entries of their time.
    """
    columns = keys.columns
    segments = rule_segments(rules).alias("r")
    k = keys.distinct().alias("k")
    inside = (F.col("k.product_id") == F.col("r.product_id")) & F.col("k.report_date").between(F.col("r.start_date"), F.col("r.end_date"))
    held = k.join(segments, inside, "left").select("k.*", "r.rule_file", F.struct("r.value", "r.saved_at").alias("rule"))
    files = {"reward": REWARD_FILE, "seed_count": SEED_FILE}
    now = held.groupBy(*columns).agg(*[F.max(F.when(F.col("rule_file") == file, F.col("rule"))).alias(c) for c, file in files.items()])
    zero = F.lit(0).cast("bigint")
    later = F.lit(False)
    for c in files:
        later |= F.coalesce(F.col(f"{c}.saved_at") > F.col("as_of"), F.lit(False))
    now = now.select(*columns, later.alias("later"), *[F.coalesce(f"{c}.value", zero).alias(c) for c in files])
    doubtful = now.where("later").select(*columns).alias("k")
    inside &= F.col("r.saved_at") <= F.col("k.as_of")
    then = doubtful.join(rules.alias("r"), inside).select("k.*", "r.rule_file", F.struct("r.seq", "r.entry_id", "r.value").alias("rule"))
    then = then.groupBy(*columns).agg(*[F.min(F.when(F.col("rule_file") == file, F.col("rule"))).alias(f"then_{c}") for c, file in files.items()])
    same = F.lit(True)
    for c in columns:
        same &= F.col(f"n.{c}").eqNullSafe(F.col(f"t.{c}"))
    both = now.alias("n").join(then.alias("t"), same, "left")
    old = [F.when(F.col("later"), F.coalesce(f"then_{c}.value", zero)).otherwise(F.col(c)).alias(f"old_{c}") for c in files]
    return both.select("n.*", *old).drop("later")
