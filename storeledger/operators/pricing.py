"""Price option summaries against the catalog.

Exact match on ``(product_id, option)``; if no row of a batch matched, the
whole batch falls back to each product's option-less catalog row, provided
that prices at least one row. The decision is per batch and all or nothing.

Both joins are always planned (no driver-side count decides between them) and
the per-batch decision is a small aggregate joined back, not a window over the
batch, so a very large store-day is never forced into a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BATCH_KEYS = ["store", "report_date"]
PRICE_FIELDS = ["unit_price", "margin_rate", "seed_unit_cost", "is_rep"]


def match_catalog(summary: DataFrame, catalog: DataFrame, scope=()) -> DataFrame:
    """Attach the exact and the fallback catalog match as structs ``exact``
    and ``alt`` (null when the key is not in the catalog). ``scope`` names
    columns that keep independent catalogs apart."""
    exact = catalog.select(
        *scope, "product_id", "option", F.struct(*PRICE_FIELDS).alias("exact")
    )
    alt = catalog.where(F.col("option") == "").select(
        *scope, "product_id", F.struct(*PRICE_FIELDS).alias("alt")
    )
    return summary.join(exact, [*scope, "product_id", "option"], "left").join(alt, [*scope, "product_id"], "left")


def fallback_decisions(matched: DataFrame, scope=()) -> DataFrame:
    """Per batch: option rows, exact and fallback match counts, and whether
    the fallback is used."""
    return (
        matched.groupBy(*scope, *BATCH_KEYS)
        .agg(
            F.count("*").alias("rows"),
            F.count("exact.margin_rate").alias("exact_matched"),
            F.count("alt.margin_rate").alias("alt_matched"),
        )
        .withColumn(
            "fallback_used", (F.col("exact_matched") == 0) & (F.col("alt_matched") > 0)
        )
    )


def apply_pricing(matched: DataFrame, decisions: DataFrame, scope=()) -> DataFrame:
    """Choose the exact or fallback match per batch; unmatched prices become 0
    and the representative flag false. Adds ``priced`` (a margin rate was
    found) before the defaults are filled in."""
    chosen = F.when(F.col("fallback_used"), F.col("alt")).otherwise(F.col("exact"))
    df = matched.join(decisions.select(*scope, *BATCH_KEYS, "fallback_used"), [*scope, *BATCH_KEYS]).withColumn(
        "chosen", chosen
    )
    return df.select(
        *[c for c in df.columns if c not in ("exact", "alt", "chosen", "fallback_used")],
        F.col("chosen.margin_rate").isNotNull().alias("priced"),
        F.coalesce(F.col("chosen.unit_price"), F.lit(0.0)).alias("unit_price"),
        F.coalesce(F.col("chosen.margin_rate"), F.lit(0.0)).alias("margin_rate"),
        F.coalesce(F.col("chosen.seed_unit_cost"), F.lit(0.0)).alias("seed_unit_cost"),
        F.coalesce(F.col("chosen.is_rep"), F.lit(False)).alias("is_rep"),
    )


def price_options(summary: DataFrame, catalog: DataFrame) -> DataFrame:
    """Option summary priced by the exact-or-fallback rule."""
    matched = match_catalog(summary, catalog)
    return apply_pricing(matched, fallback_decisions(matched))
