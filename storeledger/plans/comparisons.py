"""Jobs that relate exports and reports to each other: products ordered
together, lines that land after their day was reported, and reports that differ
from those of a desktop tool a seller is switching from."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.functions import exact_sum, strip_unicode, utc_date
from storeledger.operators.orders import conform_order_lines
from storeledger.plans.landing_jobs import late_restatements
from storeledger.plans.ledger import Ledger
from storeledger.plans.reports import all_store_daily
from storeledger.session import ensure_checkpoint_dir
from storeledger.sources.sinks import read_table_as, write_partitions

BATCH = ["store", "report_date"]


def bought_together(ledger: Ledger) -> DataFrame:
    """Every pair of products that share an order, with how many orders hold
    both and each, and the lift over independent buying.

    Lines shrink to distinct products per order before they meet, so repeated
    lines cost nothing; the pairs of an order are the result itself.
    """
    order = ["store", "order_no"]
    lines = conform_order_lines(ledger.table("order_lines"), ledger.current_files, extra=["order_no"])
    items = lines.where((strip_unicode("order_no") != "") & (F.col("product_id") != "")).select(*order, "product_id")
    items = ledger.materialize(items.distinct(), dimension=False)
    all_orders = items.select(*order).distinct().count()
    held = items.groupBy("product_id").agg(F.count("*").alias("held"))
    a, b = (items.withColumnRenamed("product_id", f"product_{side}") for side in "ab")
    pairs = a.join(b, order).where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count("*").alias("orders"))
    for side in "ab":
        pairs = pairs.join(held.toDF(f"product_{side}", f"orders_{side}"), f"product_{side}")
    both, one, other = (F.col(c).cast("double") for c in ("orders", "orders_a", "orders_b"))
    lift = both * F.lit(float(all_orders)) / (one * other)
    return pairs.select("product_a", "product_b", "orders", "orders_a", "orders_b", lift.alias("lift"))


def store_late_lines(ledger: Ledger, path: str) -> DataFrame:
    """Write the order lines of files that landed after their store-day was
    reported to ``path``, by arrival day, and return the stored table. A day is
    replaced as a whole, so a repeated run neither loses nor repeats lines."""
    late = (
        ledger.usable_orders.select("file_id", *BATCH, "arrived_at")
        .join(ledger.pairing.select(*BATCH, "ready_at"), BATCH)
        .where("arrived_at > ready_at")
        .join(late_restatements(ledger).select("file_id", F.lit(True).alias("restating")), "file_id", "left")
        .withColumns({"restating": F.coalesce("restating", F.lit(False)), "arrived_on": utc_date("arrived_at")})
    )
    lines = ledger.table("order_lines").join(ledger.materialize(late), "file_id")
    write_partitions(lines, path, ["arrived_on"])
    return read_table_as(ledger.spark, path, lines.schema)


def late_lines_per_day(late_lines: DataFrame) -> DataFrame:
    """Per arrival day: late files and lines, and the store-days and dates to rebuild."""
    files = late_lines.groupBy("arrived_on", "file_id", *BATCH, "restating").agg(F.count("*").alias("lines"))
    redo = F.col("restating")
    return files.groupBy("arrived_on").agg(
        F.count("*").alias("files"),
        F.sum("lines").alias("lines"),
        F.count_if(redo).alias("restating_files"),
        F.sum(F.when(redo, F.col("lines")).otherwise(0)).alias("restating_lines"),
        F.count_distinct(F.when(redo, F.struct(*BATCH))).alias("store_days"),
        F.count_distinct(F.when(redo, F.col("report_date"))).alias("report_dates"),
    )


def desktop_parity(waiting: Ledger, eager: Ledger) -> DataFrame:
    """Per store-day with a usable order export, the daily report's rows and
    sums here and in the desktop tool, which differs in two ways: it does not
    wait for the performance export and drops rows without an option.

    ``eager`` is a ledger with ``paired=False``. Its reports of complete
    store-days are those of ``waiting``, so they are computed once.
    """
    kept = F.col("option") != ""
    daily = all_store_daily(eager.store_report).groupBy(*BATCH).agg(
        F.count("*").alias("rows"), exact_sum("revenue").alias("revenue"), exact_sum("net_profit").alias("net_profit"),
        F.count_if(kept).alias("desktop_rows"),
        *[exact_sum(F.when(kept, F.col(c))).alias(f"desktop_{c}") for c in ("revenue", "net_profit")],
    )
    days = eager.batches.select(*BATCH).join(waiting.batches.select(*BATCH, F.lit(True).alias("paired")), BATCH, "left")
    joined = days.join(daily, BATCH, "left").withColumn("paired", F.coalesce("paired", F.lit(False)))
    ours = [F.coalesce(F.when(F.col("paired"), F.col(c)), F.lit(0)).alias(f"new_{c}") for c in ("rows", "revenue", "net_profit")]
    theirs = [F.coalesce(c, F.lit(0)).alias(c) for c in ("desktop_rows", "desktop_revenue", "desktop_net_profit")]
    return joined.select(*BATCH, "paired", *ours, *theirs)


def bought_together_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products that buyers order together."""
    return bought_together(Ledger(spark, tables_dir))


def stream_late_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that landed after their store-day was reported, counted per arrival day."""
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/late-lines-{uuid.uuid4().hex}"
    return late_lines_per_day(store_late_lines(Ledger(spark, tables_dir), path))


def desktop_parity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily reports next to those of the desktop tool, per store-day."""
    return desktop_parity(Ledger(spark, tables_dir), Ledger(spark, tables_dir, paired=False))
