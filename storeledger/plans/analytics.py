"""Analytics over the store reports and order lines: scorecards, rankings,
running and rolling totals, basket sizes, payment hours and approximate
aggregates for daily dashboards.

Aggregations are keyed by store, product or month so partial aggregation
spreads hot keys; windows run over already-aggregated (per day or per week)
rows, so a window partition holds at most one row per calendar day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeledger.functions import exact_sum, month_start, safe_ratio, to_percent
from storeledger.operators.orders import order_quantity
from storeledger.plans.ledger import Ledger
from storeledger.plans.reports import weekly

# Products listed per month by the profit ranking.
TOP_PRODUCTS = 10

# Share of a month's units that makes a product a heavy hitter.
HEAVY_HITTER_SHARE = 0.01

# Relative standard deviation of the distinct-order sketch (HyperLogLog++).
DISTINCT_ORDERS_RSD = 0.01

# Accuracy of the quantile sketch (rank error about 1 / accuracy).
QUANTILE_ACCURACY = 10000

# Payment time as exported: local time text.
PAID_AT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _zero_if_null(c):
    return F.coalesce(c, F.lit(0.0))


def store_scorecard(ledger: Ledger) -> DataFrame:
    """Monthly units, refunds, revenue, promotion spend, margin and net profit per store."""
    r = ledger.store_report.withColumn("month", month_start("report_date"))
    df = r.groupBy("store", "month").agg(
        F.count_distinct("report_date").alias("days"),
        *[exact_sum(c).alias(c) for c in ("quantity", "refund_quantity", "revenue", "net_revenue", "sales_margin")],
        F.sum("reward").cast("bigint").alias("reward"),
        exact_sum("seed_cost").alias("seed_cost"),
        exact_sum("net_profit").alias("net_profit"),
    )
    return df.withColumns(
        {
            "refund_rate": safe_ratio("refund_quantity", "quantity"),
            "profit_share": safe_ratio("net_profit", "revenue"),
        }
    )


def top_products_by_profit(ledger: Ledger, top: int = TOP_PRODUCTS) -> DataFrame:
    """The ``top`` most profitable products of each month across all stores.

    ``row_number() <= top`` lets Spark insert a partial top-k before the
    shuffle (window group limit), so only ``top`` rows per month and map task
    cross the network.
    """
    per = (
        ledger.store_report.withColumn("month", month_start("report_date"))
        .groupBy("month", "product_id")
        .agg(exact_sum("net_profit").alias("net_profit"), exact_sum("revenue").alias("revenue"))
    )
    rank = F.row_number().over(
        Window.partitionBy("month").orderBy(F.col("net_profit").desc(), F.col("product_id"))
    )
    return (
        per.withColumn("rank", rank)
        .where(F.col("rank") <= top)
        .select("month", F.col("rank").cast("int").alias("rank"), "product_id", "net_profit", "revenue")
    )


def profit_week_over_week(ledger: Ledger) -> DataFrame:
    """Weekly net profit per store next to the week before."""
    weeks = weekly(ledger.store_report).groupBy("store", "week_start").agg(
        exact_sum("net_profit").alias("net_profit")
    )
    prev = weeks.select(
        "store",
        F.date_add("week_start", 7).alias("week_start"),
        F.col("net_profit").alias("prev_net_profit"),
    )
    return weeks.join(prev, ["store", "week_start"], "left").select(
        "store", "week_start", "net_profit", "prev_net_profit",
        (F.col("net_profit") - F.col("prev_net_profit")).alias("change"),
    )


def month_to_date_profit(ledger: Ledger) -> DataFrame:
    """Running month-to-date net profit per store and day (summed as decimals,
    so the running total does not depend on evaluation order)."""
    days = ledger.store_report.groupBy("store", "report_date").agg(
        F.sum(F.col("net_profit").cast("decimal(38,6)")).alias("day_dec")
    )
    w = (
        Window.partitionBy("store", month_start("report_date"))
        .orderBy("report_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return days.select(
        "store", "report_date",
        F.col("day_dec").cast("double").alias("day_net_profit"),
        F.sum("day_dec").over(w).cast("double").alias("mtd_net_profit"),
    )


def rolling_7day_revenue(ledger: Ledger) -> DataFrame:
    """Trailing seven-day revenue per product across all stores."""
    days = ledger.store_report.groupBy("product_id", "report_date").agg(
        F.sum(F.col("revenue").cast("decimal(38,6)")).alias("day_dec")
    )
    w = (
        Window.partitionBy("product_id")
        .orderBy(F.unix_date("report_date"))
        .rangeBetween(-6, 0)
    )
    return days.select(
        "product_id", "report_date",
        F.col("day_dec").cast("double").alias("day_revenue"),
        F.sum("day_dec").over(w).cast("double").alias("revenue_7d"),
    )


def refund_rate_by_product(ledger: Ledger) -> DataFrame:
    """Refund rate per product over all reported store-days."""
    return (
        ledger.store_report.groupBy("product_id")
        .agg(
            F.count_distinct("store").alias("stores"),
            exact_sum("quantity").alias("quantity"),
            exact_sum("refund_quantity").alias("refund_quantity"),
            F.sum("order_count").cast("bigint").alias("order_count"),
            F.sum("refund_count").cast("bigint").alias("refund_count"),
        )
        .select(
            "product_id", "stores", "quantity", "refund_quantity",
            safe_ratio("refund_quantity", "quantity").alias("refund_rate"),
            "order_count", "refund_count",
        )
    )


def loss_making_options(ledger: Ledger) -> DataFrame:
    """Options that lost money in a month for a store, with the promotion costs."""
    return (
        ledger.store_report.withColumn("month", month_start("report_date"))
        .groupBy("month", "store", "product_id", "option")
        .agg(
            exact_sum("net_profit").alias("net_profit"),
            exact_sum("revenue").alias("revenue"),
            exact_sum("net_revenue").alias("net_revenue"),
            F.sum("reward").cast("bigint").alias("reward"),
            exact_sum("seed_cost").alias("seed_cost"),
        )
        .where(F.col("net_profit") < 0)
    )


def basket_size_distribution(ledger: Ledger) -> DataFrame:
    """How many orders of each size (lines per order) each store has."""
    orders = (
        ledger.current_raw_lines.where(F.col("order_no").isNotNull())
        .groupBy("store", "file_id", "order_no")
        .agg(F.count("*").alias("lines_per_order"))
    )
    return orders.groupBy("store", "lines_per_order").agg(F.count("*").alias("orders"))


def hourly_sales_profile(ledger: Ledger) -> DataFrame:
    """Lines and units by weekday (1 = Monday) and hour of payment."""
    raw = ledger.current_raw_lines
    paid = F.when(
        F.col("paid_at").rlike(PAID_AT_PATTERN),
        F.try_to_timestamp(F.col("paid_at"), F.lit("yyyy-MM-dd HH:mm:ss")),
    )
    timed = raw.select(paid.alias("paid"), order_quantity(F.col("qty_header")).alias("quantity")).where(
        F.col("paid").isNotNull()
    )
    return timed.groupBy(
        (F.weekday("paid") + 1).cast("int").alias("weekday"), F.hour("paid").cast("int").alias("hour")
    ).agg(F.count("*").alias("lines"), exact_sum("quantity").alias("units"))


def promotion_spend_summary(ledger: Ledger) -> DataFrame:
    """Monthly promotion spend per product against its net revenue."""
    df = (
        ledger.store_report.withColumn("month", month_start("report_date"))
        .groupBy("month", "product_id")
        .agg(
            F.sum("reward").cast("bigint").alias("reward"),
            exact_sum("seed_cost").alias("seed_cost"),
            exact_sum("seed_amount").alias("seed_amount"),
            exact_sum("net_revenue").alias("net_revenue"),
            exact_sum("net_profit").alias("net_profit"),
        )
    )
    ratio = safe_ratio(F.col("reward") + F.col("seed_cost"), F.col("net_revenue"))
    return df.withColumn("ad_pct", to_percent(ratio))


def reward_day_comparison(ledger: Ledger) -> DataFrame:
    """Mean daily units on days with a reward charged against other days."""
    days = ledger.store_report.groupBy("product_id", "report_date").agg(
        exact_sum("quantity").alias("units"), F.max(F.col("reward") > 0).alias("reward_day")
    )
    return (
        days.groupBy("product_id")
        .agg(
            F.count_if("reward_day").alias("reward_days"),
            F.count_if(~F.col("reward_day")).alias("other_days"),
            (exact_sum(F.when(F.col("reward_day"), F.col("units")))
             / F.count_if("reward_day")).alias("units_reward_days"),
            (exact_sum(F.when(~F.col("reward_day"), F.col("units")))
             / F.count_if(~F.col("reward_day"))).alias("units_other_days"),
        )
        .where((F.col("reward_days") > 0) & (F.col("other_days") > 0))
    )


def approx_distinct_orders(ledger: Ledger, rsd: float = DISTINCT_ORDERS_RSD) -> DataFrame:
    """Approximate distinct orders per store and month (HyperLogLog++ sketch,
    merged across tasks, so its cost stays one small sketch per group)."""
    return (
        ledger.current_raw_lines.where(F.col("order_no").isNotNull())
        .groupBy("store", month_start("report_date").alias("month"))
        .agg(F.approx_count_distinct("order_no", rsd).cast("double").alias("approx_orders"))
    )


def approx_revenue_quantiles(ledger: Ledger, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of option-level net revenue
    per store (a mergeable quantile sketch; every value returned is a data value)."""
    q = F.percentile_approx("net_revenue", [0.5, 0.9, 0.99], accuracy)
    return (
        ledger.store_report.groupBy("store")
        .agg(F.count("*").alias("rows"), q.alias("q"))
        .select("store", "rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def approx_top_products(ledger: Ledger, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Products carrying at least ``share`` of a month's units.

    Units per (month, product) are summed with partial aggregation, which is
    already a compact per-key summary; the month total comes from the same
    aggregate, and products are kept by their exact share, which is within
    any tolerance a sketch would allow.
    """
    per = (
        ledger.store_report.withColumn("month", month_start("report_date"))
        .groupBy("month", "product_id")
        .agg(exact_sum("quantity").alias("approx_units"))
    )
    totals = per.groupBy("month").agg(F.sum("approx_units").alias("total_units"))
    return (
        per.join(totals, "month")
        .where(F.col("approx_units") >= F.col("total_units") * share)
        .select("month", "product_id", "approx_units")
    )


# ---- jobs over the raw tables ------------------------------------------

def _job(fn):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return fn(Ledger(spark, tables_dir))

    job.__name__ = f"{fn.__name__}_job"
    job.__doc__ = fn.__doc__
    return job


store_scorecard_job = _job(store_scorecard)
top_products_by_profit_job = _job(top_products_by_profit)
profit_week_over_week_job = _job(profit_week_over_week)
month_to_date_profit_job = _job(month_to_date_profit)
rolling_7day_revenue_job = _job(rolling_7day_revenue)
refund_rate_by_product_job = _job(refund_rate_by_product)
loss_making_options_job = _job(loss_making_options)
basket_size_distribution_job = _job(basket_size_distribution)
hourly_sales_profile_job = _job(hourly_sales_profile)
promotion_spend_summary_job = _job(promotion_spend_summary)
reward_day_comparison_job = _job(reward_day_comparison)
approx_distinct_orders_job = _job(approx_distinct_orders)
approx_revenue_quantiles_job = _job(approx_revenue_quantiles)
approx_top_products_job = _job(approx_top_products)
