"""Odd inputs that must not stop a job."""

from __future__ import annotations

import os
from datetime import date, timedelta
from types import SimpleNamespace

import pytest

from storeledger.functions import exact_sum, normalize_id
from storeledger.plans.audits import match_audit
from storeledger.plans.models import demand_forecast
from storeledger.sources.rules import parse_rule_entries


def test_a_huge_value_does_not_stop_a_sum(spark):
    rows = spark.createDataFrame([(1, 0.1), (1, 0.2), (2, 1e33), (2, 1.0), (3, None)], "k int, x double")
    assert {r.k: r.s for r in rows.groupBy("k").agg(exact_sum("x").alias("s")).collect()} == {1: 0.3, 2: pytest.approx(1e33), 3: None}


def test_exponents_are_written_out_exactly(spark):
    expected = {
        "1e-20": "0." + "0" * 19 + "1", "1.5e-18": "0." + "0" * 17 + "15", "1e20": "1" + "0" * 20, "-12.50E1": "-125",
        ".5e1": "5", "0e5": "0", "-0e-3": "0", "+1.234e2": "123.4", "1e3": "1000", "1e99999": "1e99999", "e5": "e5",
    }
    ids = spark.createDataFrame([(x,) for x in expected], "raw string").withColumn("id", normalize_id("raw"))
    found = ids.withColumn("twice", normalize_id("id")).collect()
    assert {r.raw: r.id for r in found} == expected
    assert all(r.id == r.twice for r in found)


def test_rule_entries_with_trailing_text_are_rejected(spark):
    rule = '{"start_date": "2025-09-01", "end_date": "2025-09-02", "product_id": null, "reward": 5}'
    texts = [rule, f" {rule} ", f"{rule} xyz", f"{rule} {rule}", f"{rule}, {rule}", f"{rule}]", "", "[1]", "null"]
    rows = spark.createDataFrame([(i, "rewards", i, x) for i, x in enumerate(texts)], "entry_id long, rule_file string, seq long, entry_json string")
    reasons = [r.reason for r in parse_rule_entries(rows).orderBy("seq").collect()]
    assert reasons == [None, None, *["not_json"] * 5, "not_object", "not_object"]


def test_match_audit_has_batches_without_option_rows(spark):
    day = date(2025, 9, 1)
    ledger = SimpleNamespace(
        pairing=spark.createDataFrame([("A", day), ("B", day)], "store string, report_date date"),
        fallback=spark.createDataFrame([("A", day, 2, 1, 0, False)], "store string, report_date date, rows long, exact_matched long, alt_matched long, fallback_used boolean"),
        summary=spark.createDataFrame([("A", day, "1")], "store string, report_date date, product_id string"),
        catalog=spark.createDataFrame([("1",)], "product_id string"),
    )
    assert sorted(tuple(r)[0:1] + tuple(r)[2:] for r in match_audit(ledger).collect()) == [("A", 2, 1, False, 1, None, None), ("B", 0, 0, False, 0, [], ["1"])]


def test_forecast_leaves_out_an_unfinished_week(spark):
    monday = date(2025, 9, 1)
    rows = [("A", "1", monday + timedelta(7 * week), 8.0) for week in range(4)] + [("A", "1", monday + timedelta(29), 1.0), ("A", "2", monday - timedelta(70), 3.0)]
    report = spark.createDataFrame(rows, "store string, product_id string, report_date date, quantity double")
    found = demand_forecast(SimpleNamespace(store_report=report), weeks=4).collect()
    assert {tuple(r) for r in found} == {("A", "1", monday + timedelta(35), 8.0, 4), ("A", "2", monday + timedelta(35), 0.0, 0)}
