"""Report arithmetic: revenue, arranged purchases, margin, advertising ratio
and net profit, all as native Column expressions in the order the report
defines them (so results are reproducible to the last bit)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.functions import safe_ratio, to_percent

STORE_REPORT_COLUMNS = [
    "store", "report_date", "product_id", "product_name", "option",
    "quantity", "refund_quantity", "seed_count", "gross_amount", "refund_amount",
    "unit_price", "margin_pct", "ad_pct", "profit_pct", "seed_amount", "seed_cost",
    "seed_unit_price", "seed_unit_cost", "net_revenue", "revenue", "sales_margin",
    "net_profit", "reward", "order_count", "refund_count",
]


def revenue_metrics(df: DataFrame) -> DataFrame:
    """gross_amount, refund_amount and revenue."""
    return (
        df.withColumn("gross_amount", F.col("quantity") * F.col("unit_price"))
        .withColumn("refund_amount", F.col("refund_quantity") * F.col("unit_price"))
        .withColumn("revenue", F.col("gross_amount") - F.col("refund_amount"))
    )


def seed_adjustment(df: DataFrame) -> DataFrame:
    """Arranged purchases leave revenue and become a cost: seed_amount,
    net_revenue and seed_cost. Not capped by units sold."""
    return (
        df.withColumn("seed_amount", F.col("seed_unit_price") * F.col("seed_count"))
        .withColumn("net_revenue", F.col("revenue") - F.col("seed_amount"))
        .withColumn("seed_cost", F.col("seed_unit_cost") * F.col("seed_count"))
    )


def profit_metrics(df: DataFrame) -> DataFrame:
    """sales_margin, net_profit and the three percentages."""
    ad_rate = safe_ratio(F.col("reward") + F.col("seed_cost"), F.col("net_revenue"))
    return (
        df.withColumn("sales_margin", F.col("net_revenue") * F.col("margin_rate"))
        .withColumn("ad_rate", ad_rate)
        .withColumn(
            "net_profit", F.col("sales_margin") - F.col("seed_cost") - F.col("reward")
        )
        .withColumn("margin_pct", to_percent(F.col("margin_rate")))
        .withColumn("ad_pct", to_percent(F.col("ad_rate")))
        .withColumn("profit_pct", to_percent(F.col("margin_rate") - F.col("ad_rate")))
    )


def report_metrics(df: DataFrame) -> DataFrame:
    """All report metrics, given quantity, refund_quantity, unit_price,
    margin_rate, seed_unit_cost, seed_unit_price, seed_count and reward."""
    return profit_metrics(seed_adjustment(revenue_metrics(df)))
