"""Approximate aggregates stay within their stated error bounds."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from storeledger.functions import month_start
from storeledger.plans import analytics
from storeledger.plans.ledger import Ledger


@pytest.fixture(scope="module")
def ledger(spark, data_root):
    return Ledger(spark, os.path.join(data_root, "sf0.01"))


def test_distinct_orders_within_five_percent(ledger):
    approx = analytics.approx_distinct_orders(ledger)
    exact = (
        ledger.current_raw_lines.where(F.col("order_no").isNotNull())
        .groupBy("store", month_start("report_date").alias("month"))
        .agg(F.count_distinct("order_no").alias("exact"))
    )
    rows = approx.join(exact, ["store", "month"], "full").collect()
    assert rows
    for r in rows:
        assert abs(r.approx_orders - r.exact) <= 0.05 * r.exact


def test_quantiles_within_rank_bounds(ledger):
    got = {r.store: r for r in analytics.approx_revenue_quantiles(ledger).collect()}
    values = {}
    for r in ledger.store_report.select("store", "net_revenue").collect():
        values.setdefault(r.store, []).append(r.net_revenue)
    for store, vs in values.items():
        vs.sort()
        n = len(vs)
        row = got[store]
        assert row.rows == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            a = max(1, math.floor((q - 0.01) * n))
            b = min(n, math.ceil((q + 0.01) * n))
            assert vs[a - 1] <= v <= vs[b - 1]
            assert v in vs


def test_heavy_hitters(ledger):
    got = {(r.month, r.product_id): r.approx_units for r in analytics.approx_top_products(ledger).collect()}
    per = (
        ledger.store_report.groupBy(month_start("report_date").alias("month"), "product_id")
        .agg(F.sum("quantity").alias("units"))
        .collect()
    )
    totals = {}
    for r in per:
        totals[r.month] = totals.get(r.month, 0.0) + r.units
    for r in per:
        u, total = r.units, totals[r.month]
        if u >= 0.01 * total:
            assert (r.month, r.product_id) in got
            assert abs(got[(r.month, r.product_id)] - u) <= 0.005 * total
        if u < 0.005 * total:
            assert (r.month, r.product_id) not in got
