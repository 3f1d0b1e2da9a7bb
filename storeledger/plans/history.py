"""Earlier versions of store-day reports: what each correction replaced, when, and
what it changed."""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeledger.functions import utc_date
from storeledger.operators.metrics import STORE_REPORT_COLUMNS
from storeledger.plans.landing_jobs import late_restatements, timestamp
from storeledger.plans.ledger import Ledger
from storeledger.session import ensure_checkpoint_dir
from storeledger.sources.sinks import read_table_as, table_exists, write_partitions

BATCH = ["store", "report_date"]
ROW = ["product_id", "product_name", "option"]
VALUES = [c for c in STORE_REPORT_COLUMNS if c not in (*BATCH, *ROW)]


def reports_of_files(ledger: Ledger, files: DataFrame) -> DataFrame:
    """The store report that each order file gives on its own, with its ``order_file_id``.

    ``files`` has store, report_date and order_file_id. Versions of one store-day must
    not mix, so while they are computed each counts as a store named after its file.
    """
    version = F.concat_ws("\n", F.col("order_file_id").cast("string"), "store")
    named = ledger.materialize(files.select(version.alias("store"), "report_date", "order_file_id").distinct())
    report = ledger.for_batches(named).store_report
    parts = F.split("store", "\n", 2)
    return report.withColumns({"order_file_id": parts[0].cast("bigint"), "store": parts[1]})


def report_history(ledger: Ledger, restatements: DataFrame | None = None) -> DataFrame:
    """Every row of the reports that corrected exports replaced.

    ``valid_from`` and ``replaced_at`` say when the report held, ``change`` what the
    correction did to the row: removed, changed or same. Corrections that left the
    report as it was replaced nothing. Only the corrected store-days are computed, each
    version once. ``restatements`` may narrow down the corrections.
    """
    found = late_restatements(ledger)
    # A version holds from the correction before it, the first one from when the pair was complete.
    order = Window.partitionBy(*BATCH).orderBy("arrived_at", "file_id")
    found = found.withColumn("before", F.lag("arrived_at").over(order)).join(ledger.pairing.select(*BATCH, "ready_at"), BATCH)
    found = found.select(
        *BATCH, "replaced_file_id", F.col("file_id").alias("replaced_by"), F.coalesce("before", "ready_at").alias("valid_from"), F.col("arrived_at").alias("replaced_at")
    )
    if restatements is not None:
        found = found.join(restatements.select("replaced_by"), "replaced_by", "left_semi")
    found = ledger.materialize(found)
    files = found.select(*BATCH, F.col("replaced_file_id").alias("order_file_id")).union(found.select(*BATCH, F.col("replaced_by").alias("order_file_id")))
    versions = ledger.materialize(reports_of_files(ledger, files), dimension=False)
    old = versions.join(found.withColumnRenamed("replaced_file_id", "order_file_id"), [*BATCH, "order_file_id"]).withColumnRenamed("order_file_id", "replaced_file_id")
    new = versions.select(F.col("order_file_id").alias("replaced_by"), *ROW, F.struct(*VALUES).alias("new"))
    compared = old.join(new, ["replaced_by", *ROW], "left").withColumn(
        "change", F.when(F.col("new").isNull(), "removed").when(F.struct(*VALUES).eqNullSafe(F.col("new")), "same").otherwise("changed")
    )
    compared = ledger.materialize(compared.drop("new"), dimension=False)
    # A correction may also only add rows.
    sizes = versions.groupBy(F.col("order_file_id").alias("replaced_by")).agg(F.count("*").alias("rows"))
    real = compared.groupBy("replaced_by").agg(F.count("*").alias("old_rows"), F.count_if(F.col("change") == "same").alias("same")).join(sizes, "replaced_by", "left")
    real = real.where("same < old_rows OR NOT rows <=> old_rows").select("replaced_by")
    return compared.join(real, "replaced_by", "left_semi").select(*STORE_REPORT_COLUMNS, "replaced_file_id", "replaced_by", "valid_from", "replaced_at", "change")


def update_history(ledger: Ledger, path: str) -> DataFrame:
    """Add the replaced reports that ``path`` does not hold yet; returns the stored history.

    The history is kept by the day of replacement, and a day with something new is
    written anew as a whole: a stopped or repeated run neither loses nor repeats a report.
    """
    found = late_restatements(ledger).select(F.col("file_id").alias("replaced_by"), utc_date("arrived_at").alias("replaced_on"))
    seen = f"{path}/corrections"
    if table_exists(ledger.spark, seen):
        known = read_table_as(ledger.spark, seen, found.schema)
        found = found.join(found.join(known, "replaced_by", "left_anti").select("replaced_on").distinct(), "replaced_on", "left_semi")
    found = ledger.materialize(found.select("replaced_by", "replaced_on"))
    history = report_history(ledger, found).withColumn("replaced_on", utc_date("replaced_at"))
    if not found.isEmpty():
        write_partitions(history, f"{path}/reports", ["replaced_on"], touched=found.select("replaced_on").distinct())
        write_partitions(found, seen, ["replaced_on"])
    elif not table_exists(ledger.spark, f"{path}/reports"):
        return history
    return read_table_as(ledger.spark, f"{path}/reports", history.schema).where("replaced_by IS NOT NULL")


def report_as_of(history: DataFrame, current: DataFrame, pairing: DataFrame, moment: datetime) -> DataFrame:
    """The store report as it stood at ``moment``, from the stored history and the current report."""
    at = timestamp(moment)
    past = history.where((F.col("valid_from") <= at) & (at < F.col("replaced_at"))).select(*STORE_REPORT_COLUMNS)
    # A store-day's current report holds from its last replacement on.
    since = history.groupBy(*BATCH).agg(F.max("replaced_at").alias("since"))
    since = pairing.select(*BATCH, "ready_at").join(since, BATCH, "left").where(F.coalesce("since", "ready_at") <= at)
    return past.unionByName(current.join(since, BATCH, "left_semi").select(*STORE_REPORT_COLUMNS))


# ---- jobs over the raw tables ------------------------------------------

def report_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of every report that a corrected export replaced, stored below ``spark.checkpoint.dir``."""
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/report-history-{uuid.uuid4().hex}"
    return update_history(Ledger(spark, tables_dir), path).drop("valid_from", "replaced_on")
