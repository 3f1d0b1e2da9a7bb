"""Report jobs: the store report per store-day and option, the all-store
daily report, weekly and monthly roll-ups, pivots and batch totals.

Each ``*_job(spark, tables_dir)`` reads the raw tables and returns the result
DataFrame; the DataFrame-level builders take the frames they need so they can
also run inside a streaming micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.functions import exact_sum, month_start, round_tenth, week_start
from storeledger.plans.ledger import Ledger

REPORT_KEYS = ["store", "product_id", "product_name", "option"]

# Columns summed when store reports are rolled up, in report order.
SUMMED_DOUBLES = [
    "quantity", "refund_quantity", "gross_amount", "refund_amount", "seed_amount",
    "seed_cost", "net_revenue", "revenue", "sales_margin", "net_profit",
]
SUMMED_LONGS = ["seed_count", "reward"]
ROLLUP_ORDER = [
    "quantity", "refund_quantity", "seed_count", "gross_amount", "refund_amount",
    "unit_price", "margin_pct", "ad_pct", "profit_pct", "seed_amount", "seed_cost",
    "net_revenue", "revenue", "sales_margin", "net_profit", "reward",
]


def rollup_reports(reports: DataFrame, period_col: str, period, scope=()) -> DataFrame:
    """Sum store reports over a period in the daily layout.

    Twelve columns are summed; unit_price and the three percentages are
    unweighted means over the rows present, the percentages rounded again.
    Nothing is totalled across stores. Sums of doubles are taken as decimals,
    so the result does not depend on the order rows meet after a shuffle.
    ``scope`` names columns that keep independent sellers apart.
    """
    n = F.count("*")
    aggs = [exact_sum(c).alias(c) for c in SUMMED_DOUBLES]
    aggs += [F.sum(c).cast("bigint").alias(c) for c in SUMMED_LONGS]
    aggs.append((exact_sum("unit_price") / n).alias("unit_price"))
    aggs += [round_tenth(exact_sum(c) / n).alias(c) for c in ("margin_pct", "ad_pct", "profit_pct")]
    return (
        reports.withColumn(period_col, period)
        .groupBy(*scope, period_col, *REPORT_KEYS)
        .agg(*aggs)
        .select(*scope, period_col, *REPORT_KEYS, *ROLLUP_ORDER)
    )


def all_store_daily(reports: DataFrame, scope=()) -> DataFrame:
    """Per date, every store's report rows consolidated (stores kept apart)."""
    return rollup_reports(reports, "report_date", F.col("report_date"), scope)


def weekly(reports: DataFrame) -> DataFrame:
    """Store reports summed over Monday-to-Sunday weeks."""
    return rollup_reports(reports, "week_start", week_start("report_date"))


def monthly(reports: DataFrame) -> DataFrame:
    """Store reports summed over calendar months."""
    return rollup_reports(reports, "month", month_start("report_date"))


def long_pivot(reports: DataFrame, value: str) -> DataFrame:
    """Per batch, the product name × option matrix of ``value`` in long form,
    zero-filled over the full cross product of the batch's names and options.

    Options are free text, so a wide pivot could exceed any column limit; the
    long form keeps one row per cell. Most cells are zero: they are written out
    only where the result is read, next to the cells that each name really
    has, so that no shuffle carries the cross product. A name's cells are brought
    together once, for their sums and for their list.
    """
    keys = ["store", "report_date"]
    cells = reports.select(*keys, "product_name", "option", value).repartition(*keys, "product_name").groupBy(*keys, "product_name", "option").agg(F.coalesce(exact_sum(value), F.lit(0.0)).alias(value))
    names = cells.groupBy(*keys, "product_name").agg(F.collect_list(F.struct("option", value)).alias("sold"))
    options = reports.select(*keys, "option").distinct().groupBy(*keys).agg(F.collect_list("option").alias("options"))
    unsold = F.transform(F.array_except("options", "sold.option"), lambda o: F.struct(o.alias("option"), F.lit(0.0).alias(value)))
    return names.join(options, keys).select(*keys, "product_name", F.inline(F.concat("sold", unsold)))


def batch_totals(ledger: Ledger) -> DataFrame:
    """One monitoring row per ready batch."""
    keys = ["store", "report_date"]
    report = ledger.store_report.groupBy(*keys).agg(
        F.count("*").alias("option_rows"),
        exact_sum("quantity").alias("units"),
        exact_sum("refund_quantity").alias("refunded_units"),
        exact_sum("revenue").alias("revenue"),
        exact_sum("sales_margin").alias("sales_margin"),
    )
    lines = ledger.current_lines.groupBy(*keys).agg(
        F.count_if(F.col("refund_quantity") > 0).alias("refund_lines"),
        F.count_if(F.col("product_name").isNull()).alias("nameless_lines"),
        F.count("*").alias("lines"),
    )
    df = ledger.pairing.select(*keys).join(report, keys, "left").join(lines, keys, "left")
    zero_l, zero_d = F.lit(0).cast("bigint"), F.lit(0.0)
    return df.select(
        *keys,
        F.coalesce("option_rows", zero_l).alias("option_rows"),
        F.coalesce("units", zero_d).alias("units"),
        F.coalesce("refunded_units", zero_d).alias("refunded_units"),
        F.coalesce("refund_lines", zero_l).alias("refund_lines"),
        F.coalesce("nameless_lines", zero_l).alias("nameless_lines"),
        F.coalesce("lines", zero_l).alias("lines"),
        F.coalesce("revenue", zero_d).alias("revenue"),
        F.coalesce("sales_margin", zero_d).alias("sales_margin"),
    )


# ---- jobs over the raw tables ------------------------------------------

def store_daily_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, refunds, margin, promotion cost and net profit per store, day
    and product option, from raw exports, catalog and rules."""
    return Ledger(spark, tables_dir).store_report


def all_store_daily_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stores' reports of each date in one daily report, stores kept apart."""
    return all_store_daily(Ledger(spark, tables_dir).store_report)


def weekly_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily reports summed over Monday-to-Sunday weeks."""
    return weekly(Ledger(spark, tables_dir).store_report)


def monthly_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily reports summed over calendar months."""
    return monthly(Ledger(spark, tables_dir).store_report)


def quantity_pivot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store-day, product name × option matrix of units, long form."""
    return long_pivot(Ledger(spark, tables_dir).store_report, "quantity")


def margin_pivot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store-day, product name × option matrix of sales margin, long form."""
    return long_pivot(Ledger(spark, tables_dir).store_report, "sales_margin")


def batch_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One summary row per reported store-day."""
    return batch_totals(Ledger(spark, tables_dir))
