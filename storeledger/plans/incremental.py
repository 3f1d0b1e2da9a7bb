"""Resumable reporting: which batches a run must (re)compute, report
versioning, and the batch runs that write the stored tables.

Layout of an output folder written by :func:`run_reports`:

``manifest/``           every arrival, classified (overwritten each run)
``quarantine/``         order exports that could not be ingested
``rule_quarantine/``    promotion rule entries that were skipped, with the reason
``store_report/``       partitioned by report_date and store
``daily_report/``       partitioned by report_date
``weekly_report/``, ``monthly_report/``  partitioned by period
``done/``               one marker per reported batch and order content
``report_history/``     earlier versions of replaced store-day reports
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.functions import month_start, week_start
from storeledger.plans.landing_jobs import EARLIER_RUN_END, timestamp
from storeledger.plans.ledger import Ledger
from storeledger.plans.reports import all_store_daily, monthly, weekly
from storeledger.session import ensure_checkpoint_dir
from storeledger.sources import landing
from storeledger.sources.rules import rule_entry_rejects
from storeledger.sources.sinks import (
    REPORT_ORDER,
    append_rows,
    overwrite_table,
    read_reports,
    table_exists,
    write_checked_partitions,
    write_partitions,
)

BATCH = ["store", "report_date"]


def _current_content(ledger: Ledger, batches: DataFrame) -> DataFrame:
    files = ledger.files.select(F.col("file_id").alias("order_file_id"), "content_sha256")
    return batches.join(files, "order_file_id")


def incremental_catchup(ledger: Ledger, earlier_end: datetime = EARLIER_RUN_END) -> DataFrame:
    """Batches a run resumed after ``earlier_end`` must (re)compute: 'new'
    when they became ready later, 'restated' when their current order file's
    content changed since the earlier run saw them."""
    cutoff = timestamp(earlier_end)
    now = _current_content(ledger, ledger.pairing)
    before = _current_content(
        ledger, landing.export_pairing(ledger.files.where(F.col("arrived_at") <= cutoff))
    ).select(*BATCH, F.col("content_sha256").alias("earlier_sha256"))
    new = now.where(F.col("ready_at") > cutoff).select(
        *BATCH, F.lit("new").alias("reason"), "order_file_id"
    )
    restated = (
        now.where(F.col("ready_at") <= cutoff)
        .join(before, BATCH)
        .where(F.col("content_sha256") != F.col("earlier_sha256"))
        .select(*BATCH, F.lit("restated").alias("reason"), "order_file_id")
    )
    return new.unionByName(restated)


def _row_fingerprints(report: DataFrame) -> DataFrame:
    """Per batch, the row count and an order-free sum of row hashes: two
    reports with equal fingerprints hold the same multiset of rows."""
    row_hash = F.xxhash64(*[F.col(c) for c in report.columns]).cast("decimal(38,0)")
    return report.groupBy(*BATCH).agg(F.count("*").alias("rows"), F.sum(row_hash).alias("digest"))


def report_versioning(ledger: Ledger, history: str | None = None) -> DataFrame:
    """Batches whose report from the earliest usable order file differs from
    the report of the current file. Only batches with several order files are
    reported, once from each of the two files. The replaced reports are appended
    to the table at ``history``, with the time their successor landed."""
    redelivered = ledger.materialize(
        ledger.batches.where(F.col("order_arrivals") >= 2).select(
            *BATCH, F.col("first_order_file_id").alias("old_file_id"), F.col("order_file_id").alias("new_file_id")
        )
    )
    old_report, new_report = (
        ledger.for_batches(redelivered.select(*BATCH, F.col(file_id).alias("order_file_id"))).store_report
        for file_id in ("old_file_id", "new_file_id")
    )
    if history:
        old_report = ledger.materialize(old_report, dimension=False)
    old, new = _row_fingerprints(old_report), _row_fingerprints(new_report)
    zero = F.lit(0).cast("bigint")
    changed = (
        redelivered.join(old.withColumnsRenamed({"rows": "old_rows", "digest": "old_digest"}), BATCH, "left")
        .join(new.withColumnsRenamed({"rows": "new_rows", "digest": "new_digest"}), BATCH, "left")
        .withColumns({"old_rows": F.coalesce("old_rows", zero), "new_rows": F.coalesce("new_rows", zero)})
        .where(
            (F.col("old_rows") != F.col("new_rows"))
            | ~F.col("old_digest").eqNullSafe(F.col("new_digest"))
        )
        .select(*BATCH, "old_file_id", "new_file_id", "old_rows", "new_rows")
    )
    if history:
        changed = ledger.materialize(changed)
        landed = ledger.files.select(F.col("file_id").alias("new_file_id"), F.col("arrived_at").alias("replaced_at"))
        append_rows(old_report.join(changed.join(landed, "new_file_id").select(*BATCH, "replaced_at"), BATCH), history)
    return changed


# ---- runs that write the stored tables ---------------------------------

def _done_markers(ledger: Ledger, batches: DataFrame, run_at: datetime) -> DataFrame:
    return _current_content(ledger, batches.select(*BATCH, "order_file_id")).select(
        *BATCH, "order_file_id", "content_sha256", timestamp(run_at).alias("reported_at")
    )


def run_reports(
    spark: SparkSession, tables_dir: str, out_dir: str, run_at: datetime | None = None
) -> dict:
    """Report every ready batch that is new or whose order content changed
    since the last run recorded in ``out_dir/done``; replace those store-day
    partitions (keeping the replaced version in the history), rebuild the
    daily, weekly and monthly reports of the touched dates, and only then
    mark the batches done. A second run on the same inputs does nothing.
    """
    run_at = run_at or datetime.now(timezone.utc)
    ledger = Ledger(spark, tables_dir)
    out = out_dir.rstrip("/")
    overwrite_table(ledger.manifest, f"{out}/manifest")
    overwrite_table(ledger.rejects, f"{out}/quarantine")
    overwrite_table(rule_entry_rejects(ledger.table("rule_entries")), f"{out}/rule_quarantine")

    ready = _current_content(ledger, ledger.pairing)
    if table_exists(spark, f"{out}/done"):
        done = spark.read.parquet(f"{out}/done")
        latest = done.groupBy(*BATCH).agg(F.max_by("content_sha256", "reported_at").alias("done_sha256"))
        todo = ready.join(latest, BATCH, "left").where(
            ~F.col("content_sha256").eqNullSafe(F.col("done_sha256"))
        )
    else:
        todo = ready
    todo = ledger.materialize(todo.select(*BATCH, "order_file_id"))
    if todo.isEmpty():
        return {"batches": 0, "store_rows": 0, "daily_rows": 0}

    # Only the lines of these batches are aggregated, however long the history is.
    report = Ledger(spark, tables_dir, files_with_rows=ledger.files.where("usable"), only=todo).store_report
    store_path = f"{out}/store_report"
    schema, partitions = report.schema, ["report_date", "store"]
    if table_exists(spark, store_path) and table_exists(spark, f"{out}/done"):
        previous = read_reports(spark, store_path, schema, partitions).join(todo.select(*BATCH), BATCH, "left_semi")
        # A run that stopped after this point may have replaced reports already:
        # the history then holds the earlier version, and must not get the new one.
        run = spark.read.parquet(f"{out}/done").select("reported_at").distinct().count()
        if table_exists(spark, f"{out}/report_history"):
            kept = spark.read.parquet(f"{out}/report_history").where(F.col("run") == run)
            previous = previous.join(kept.select(*BATCH).distinct(), BATCH, "left_anti")
        append_rows(previous.withColumns({"replaced_at": timestamp(run_at), "run": F.lit(run)}), f"{out}/report_history")
    store_rows = write_partitions(report, store_path, partitions, REPORT_ORDER, todo)

    dates = todo.select("report_date").distinct()
    stored = read_reports(spark, store_path, schema, partitions).join(dates, "report_date", "left_semi")
    daily_rows = write_checked_partitions(
        spark, all_store_daily(stored), f"{out}/daily_report", ["report_date"], dates,
        ["store", *REPORT_ORDER],
    )
    # Weekly and monthly roll-ups are rebuilt only for the periods touched.
    all_stored = read_reports(spark, store_path, schema, partitions)
    for name, period_col, period in (
        ("weekly_report", "week_start", week_start), ("monthly_report", "month", month_start)
    ):
        touched = dates.select(period("report_date").alias(period_col)).distinct()
        rows = all_stored.withColumn(period_col, period("report_date")).join(touched, period_col, "left_semi")
        rollup = weekly if period_col == "week_start" else monthly
        write_partitions(rollup(rows.drop(period_col)), f"{out}/{name}", [period_col], touched=touched)
    append_rows(_done_markers(ledger, todo, run_at), f"{out}/done")
    return {"batches": todo.count(), "store_rows": store_rows, "daily_rows": daily_rows}


# ---- jobs over the raw tables ------------------------------------------

def incremental_catchup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batches a resumed run must compute: new ones and restated ones."""
    return incremental_catchup(Ledger(spark, tables_dir))


def report_versioning_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store-days whose report changed between the first and the current order file; the replaced reports stay below ``spark.checkpoint.dir``."""
    history = f"{ensure_checkpoint_dir(spark).rstrip('/')}/report-history-{uuid.uuid4().hex}"
    return report_versioning(Ledger(spark, tables_dir), history)
