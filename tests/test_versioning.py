"""Report versioning against a direct comparison of the two reports."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from storeledger.plans.incremental import report_versioning
from storeledger.plans.ledger import Ledger


def test_only_redelivered_batches_are_reported_and_replaced_reports_are_kept(spark, data_root, tmp_path):
    ledger = Ledger(spark, os.path.join(data_root, "sf0.001"))
    changed = report_versioning(ledger, f"{tmp_path}/history").collect()
    assert "summary" not in vars(ledger)  # the order lines of all batches
    kept = spark.read.parquet(f"{tmp_path}/history").groupBy("store", "report_date").count().collect()
    assert {tuple(r) for r in kept} == {(r.store, r.report_date, r.old_rows) for r in changed if r.old_rows}


def test_versioning_matches_direct_comparison(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.01")
    latest = Ledger(spark, tables_dir)
    earliest = Ledger(spark, tables_dir, file_choice="earliest")
    got = {(r.store, r.report_date): r for r in report_versioning(latest).collect()}
    batches = latest.batches.where("order_arrivals >= 2").collect()
    assert batches
    want = set()
    for b in batches:
        key = (F.col("store") == b.store) & (F.col("report_date") == F.lit(b.report_date))
        new, old = latest.store_report.where(key), earliest.store_report.where(key)
        if new.exceptAll(old).count() or old.exceptAll(new).count():
            want.add((b.store, b.report_date))
            row = got[(b.store, b.report_date)]
            assert (row.old_file_id, row.new_file_id) == (b.first_order_file_id, b.order_file_id)
            assert (row.old_rows, row.new_rows) == (old.count(), new.count())
    assert set(got) == want
