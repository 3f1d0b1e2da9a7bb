"""Bulk-edit replay against a direct Python replay over the same inputs."""

from __future__ import annotations

import os
import random
import time
from datetime import date
import pyarrow as pa
import pyarrow.parquet as pq
import pytest


def _parse(text):
    try:
        y, m, d = (int(x) for x in text.split("-"))
        return date(y, m, d)
    except (ValueError, AttributeError):
        return None


def brute_force(edits, reps, rules):
    """Replay edits one at a time over a growing list of rule entries."""
    limits = {"rewards": 999999, "purchases": 9999}
    entries = [(r["rule_file"], r["seq"], r["product_id"], r["start_date"], r["end_date"], r["value"]) for r in rules]
    next_seq = {f: max([e[1] for e in entries if e[0] == f], default=-1) + 1 for f in limits}
    out = {}
    for e in sorted(edits, key=lambda e: (e["edited_at"], e["edit_id"])):
        f, day = e["rule_file"], e["edited_at"].date()
        needle = e["search_text"].lower()
        new = []
        for pid, name in sorted(reps, key=lambda r: (r[0], r[1] or "")):
            matched = needle == "" or (name is not None and needle in name.lower())
            if matched:
                value = min(max(e["value"], 0), limits[f])
            else:
                covering = [x for x in entries if x[0] == f and x[2] == pid and x[3] and x[4] and x[3] <= day <= x[4]]
                value = max(covering, key=lambda x: x[1])[5] if covering else 0
            out[(e["edit_id"], pid, name)] = (f, e["start_date"], e["end_date"], value, matched)
            new.append((f, pid, _parse(e["start_date"]), _parse(e["end_date"]), value))
        for f2, pid, s, t, v in new:
            entries.append((f2, next_seq[f2], pid, s, t, v))
            next_seq[f2] += 1
    return out


def test_rule_files_are_read_in_order_and_bad_files_give_nothing(spark, tmp_path):
    from storeledger.sources.rules import read_rule_files, rules_load

    # Made-up rule files for the test.
    (tmp_path / "rewards.json").write_text(
        '{"rewards": [{"start_date": "2025-09-01", "end_date": "2025-09-02", "product_id": "1001.0", "reward": 3000},'
        ' {"start_date": "2025/09/01", "end_date": "2025-09-02", "product_id": "1", "reward": 1}]}',
        encoding="utf-8",
    )
    (tmp_path / "purchases.json").write_text("{not json", encoding="utf-8")
    entries = read_rule_files(
        spark,
        {"rewards": str(tmp_path / "rewards.json"), "purchases": str(tmp_path / "purchases.json"),
         "missing": str(tmp_path / "none.json")},
    )
    rows = sorted((r.rule_file, r.seq) for r in entries.collect())
    assert rows == [("rewards", 0), ("rewards", 1)]
    table = entries.withColumn("entry_id", entries["seq"])
    valid = rules_load(table).collect()
    assert [(r.seq, r.product_id, r.value) for r in valid] == [(0, "1001", 3000)]
