"""The flagship plans stay on the JVM, never compare all pairs and read only
the columns they use."""

from __future__ import annotations

import os
import re

import pytest

from storeledger.operators.orders import option_summary
from storeledger.plans import analytics, reports
from storeledger.plans.ledger import Ledger

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def ledger(spark, data_root):
    return Ledger(spark, os.path.join(data_root, "sf0.001"))


@pytest.mark.parametrize(
    "build",
    [
        lambda l: l.store_report,
        lambda l: reports.all_store_daily(l.store_report),
        lambda l: reports.weekly(l.store_report),
        lambda l: analytics.top_products_by_profit(l),
        lambda l: analytics.month_to_date_profit(l),
    ],
)
def test_no_python_or_pairwise_operators(ledger, build):
    plan = _plan(build(ledger))
    for op in FORBIDDEN:
        assert op not in plan, op
    for window in re.findall(r"Window \[[^\n]*", plan):
        assert "partitionBy" not in window or "[]" not in window.split("partitionBy")[0]


def test_order_line_scan_reads_only_used_columns(ledger):
    plan = _plan(ledger.store_report)
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    line_scans = [s for s in schemas if "option_info" in s]
    assert line_scans
    for s in line_scans:
        assert "ship_memo" not in s and "paid_at" not in s


def test_code_for_each_order_line_stays_small_enough_to_be_compiled(spark, ledger, capsys):
    # The JVM only interprets methods of more than 8000 bytes, which is many times slower.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        option_summary(ledger.current_lines).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000


def test_pivot_fills_in_zeros_after_the_last_shuffle(spark):
    rows = [("A", "2025-07-01", f"name {i}", f"option {i}", 1.0 + i) for i in range(30)]
    rows += [("A", "2025-07-01", "name 0", "option 1", 5.0), ("A", "2025-07-01", "name 0", "option 1", 6.0), ("B", "2025-07-01", "name 0", "", 2.0)]
    report = spark.createDataFrame(rows, "store string, report_date string, product_name string, option string, quantity double")
    pivot = reports.long_pivot(report, "quantity")
    plan = _plan(pivot)
    assert 0 < plan.find("Generate") < plan.find("Exchange")
    found = {tuple(r)[:1] + tuple(r)[2:4]: r["quantity"] for r in pivot.collect()}
    assert len(found) == pivot.count() == 901
    assert {k: v for k, v in found.items() if v} == {**{("A", f"name {i}", f"option {i}"): 1.0 + i for i in range(30)}, ("A", "name 0", "option 1"): 11.0, ("B", "name 0", ""): 2.0}


def test_margin_pivot_shuffles_only_the_cells_with_sales(spark):
    rows = [("A", "2025-07-01", "name 0", "option 0", 1.5), ("A", "2025-07-01", "name 1", "option 1", -2.0), ("A", "2025-07-01", "name 1", "option 0", None)]
    pivot = reports.long_pivot(spark.createDataFrame(rows, "store string, report_date string, product_name string, option string, sales_margin double"), "sales_margin")
    plan = _plan(pivot)
    assert 0 < plan.find("Generate") < plan.find("Exchange")
    assert sorted(tuple(r)[2:] for r in pivot.collect()) == [("name 0", "option 0", 1.5), ("name 0", "option 1", 0.0), ("name 1", "option 0", 0.0), ("name 1", "option 1", -2.0)]


def test_option_rows_stay_where_they_are_while_they_are_priced(ledger):
    # Catalog, fallback decisions and promotion rules are small and go to the option rows instead.
    plan = _plan(ledger.store_report.drop("order_count", "refund_count"))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan


def test_pivot_brings_cells_together_once_for_sums_and_lists(ledger):
    plan = _plan(reports.long_pivot(ledger.store_report, "sales_margin")).split("Initial Plan")[0]
    by_cell = [line for line in plan.splitlines() if "hashpartitioning(store" in line and "option" in line.split("hashpartitioning")[1] and "product_name" in line]
    assert not by_cell
