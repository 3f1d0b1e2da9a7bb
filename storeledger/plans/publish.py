"""Reports and counts stored for other programs to read on: the daily report in sheet
order, and order sketches that add up over any period."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeledger.functions import week_start
from storeledger.plans.ledger import Ledger
from storeledger.plans.reports import all_store_daily
from storeledger.session import ensure_checkpoint_dir
from storeledger.sources.sinks import read_table_as, write_partitions

SHEET_ORDER = ["report_date", "store", "product_id", "product_name", "option"]

# Size of an order sketch: 2^14 registers, for a standard error of about 0.8 %.
SKETCH_SIZE = 14


def publish_sorted(daily: DataFrame, path: str, files: int | None = None) -> DataFrame:
    """Write a daily report as files that give it in sheet order when read by name.

    ``position`` numbers the rows of each date from 1. Rows are dealt to tasks by
    ranges of the order, so a large date is spread over several files; each file then
    only needs to know how many rows of its first date lie before it. Texts sort by
    code point, nulls first. Spark chooses the number of files unless ``files`` says it.
    """
    spark = daily.sparkSession
    ensure_checkpoint_dir(spark)
    ordered = [F.col(c).asc_nulls_first() for c in SHEET_ORDER]
    dealt = daily.repartitionByRange(*([files] if files else []), *ordered).sortWithinPartitions(*ordered)
    # The range and place of a row are stored with it: dealt anew, they could differ.
    dealt = dealt.withColumns({"part": F.spark_partition_id(), "place": F.monotonically_increasing_id()}).checkpoint()
    pieces = dealt.groupBy("report_date", "part").agg(F.min("place").alias("first"), F.count("*").alias("rows"))
    before = Window.partitionBy("report_date").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.withColumn("before", F.coalesce(F.sum("rows").over(before), F.lit(0))).drop("rows")
    # One row per date and range: at most as many as there are dates and tasks.
    found = dealt.join(F.broadcast(pieces), ["report_date", "part"]).withColumn("position", F.col("place") - F.col("first") + F.col("before") + 1)
    found = found.select("report_date", "position", *[c for c in daily.columns if c != "report_date"])
    found.write.parquet(path)
    return read_table_as(spark, path, found.schema)


def store_order_sketches(ledger: Ledger, path: str) -> DataFrame:
    """Store one sketch of the distinct order numbers of each reported store-day, by date.

    Only the ledger's store-days are read, so a run that reports few days adds few.
    """
    lines = ledger.current_raw_lines.where("order_no IS NOT NULL")
    sketches = lines.groupBy("store", "report_date").agg(F.hll_sketch_agg("order_no", F.lit(SKETCH_SIZE)).alias("orders"))
    write_partitions(sketches, path, ["report_date", "store"])
    return read_table_as(ledger.spark, path, sketches.schema)


def distinct_orders(sketches: DataFrame, name: str, period: Column) -> DataFrame:
    """Distinct orders per store and period, within a few percent, from stored sketches alone."""
    merged = F.hll_sketch_estimate(F.hll_union_agg("orders"))
    return sketches.groupBy("store", period.alias(name)).agg(merged.cast("double").alias("approx_orders"))


# ---- jobs over the raw tables ------------------------------------------

def _folder(spark: SparkSession, name: str) -> str:
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def sorted_daily_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each date's daily report in sheet order, with row numbers."""
    daily = all_store_daily(Ledger(spark, tables_dir).store_report).select(*SHEET_ORDER, "revenue", "net_profit")
    return publish_sorted(daily, _folder(spark, "sorted-report"))


def weekly_distinct_orders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct orders per store and week, merged from daily sketches."""
    sketches = store_order_sketches(Ledger(spark, tables_dir), _folder(spark, "order-sketches"))
    return distinct_orders(sketches, "week_start", week_start("report_date"))
