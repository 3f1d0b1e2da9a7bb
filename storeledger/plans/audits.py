"""Catalog, rule and data-quality jobs: the normalisations every join relies
on, duplicates, unusable cells, unmatched keys and rule conflicts.

Every audit is an aggregation with partial (map-side) aggregation, keyed so a
hot product or store spreads over many tasks; none collects an unbounded group.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeledger.functions import normalize_id, normalize_option, strip_unicode
from storeledger.functions.text import is_decimal_text
from storeledger.operators.orders import order_quantity, quantity_defaulted
from storeledger.operators.rules import resolve_rule_values
from storeledger.plans.ledger import Ledger
from storeledger.sources import catalog as catalog_src
from storeledger.sources.rules import rule_entry_rejects

BATCH = ["store", "report_date"]

# Rule days checked for conflicts: the reporting period.
RULE_PERIOD = (date(2025, 7, 1), date(2025, 9, 30))

# How many sample keys a match audit lists when nothing matched.
SAMPLE_KEYS = 5


def _cells(df: DataFrame, source: str, columns) -> DataFrame:
    """One row per cell of ``columns`` (nulls kept), tagged with ``source``."""
    return df.select(F.lit(source).alias("source"), F.explode(F.array(*columns)).alias("raw"))


def id_normalization_audit(ledger: Ledger) -> DataFrame:
    """Every raw product ID text with its canonical ID and how many cells hold it."""
    cells = _cells(ledger.table("order_lines"), "orders", ["product_no", "product_code"]).unionByName(
        _cells(ledger.table("catalog_rows"), "catalog", ["product_no"])
    )
    return (
        cells.groupBy("source", "raw")
        .count()
        .select(
            "source",
            F.col("raw").alias("raw_id"),
            normalize_id("raw").alias("product_id"),
            F.col("count").alias("rows"),
        )
    )


def option_normalization_audit(ledger: Ledger) -> DataFrame:
    """Every raw option text with its canonical option and how many cells hold it."""
    cells = _cells(ledger.table("order_lines"), "orders", ["option_info"]).unionByName(
        _cells(ledger.table("catalog_rows"), "catalog", ["option_info"])
    )
    return (
        cells.groupBy("source", "raw")
        .count()
        .select(
            "source",
            F.col("raw").alias("raw_option"),
            normalize_option("raw").alias("option"),
            F.col("count").alias("rows"),
        )
    )


def catalog_duplicate_audit(ledger: Ledger) -> DataFrame:
    """Catalog keys held by several rows, and which row sets the price."""
    return (
        ledger.catalog_rows.groupBy("product_id", "option")
        .agg(
            F.count("*").alias("rows"),
            F.min("row_no").alias("kept_row_no"),
            F.max("row_no").alias("last_row_no"),
            F.count_distinct("unit_price").alias("distinct_prices"),
        )
        .where(F.col("rows") >= 2)
        .select(
            "product_id", "option", "rows", (F.col("rows") - 1).alias("extra_rows"),
            "kept_row_no", "last_row_no", "distinct_prices",
        )
    )


def catalog_cell_issues(ledger: Ledger) -> DataFrame:
    """Catalog rows whose cells cannot be used as given."""
    raw = ledger.table("catalog_rows")

    def not_decimal(c):
        s = strip_unicode(c)
        return F.col(c).isNull() | ~is_decimal_text(s)

    seed = strip_unicode("seed_unit_cost")
    issues = F.array(
        F.when(F.col("product_no").isNull() | (strip_unicode("product_no") == ""), F.lit("no_id")),
        F.when(not_decimal("sale_price"), F.lit("bad_price")),
        F.when(not_decimal("margin_rate"), F.lit("bad_margin")),
        F.when((seed != "") & ~is_decimal_text(seed), F.lit("bad_seed_cost")),
    )
    return (
        raw.select(
            "row_no",
            normalize_id("product_no").alias("product_id"),
            F.filter(issues, lambda x: x.isNotNull()).alias("issues"),
        )
        .where(F.size("issues") > 0)
    )


def rep_flag_audit(ledger: Ledger) -> DataFrame:
    """Products with no representative option or several."""
    return (
        ledger.catalog_rows.groupBy("product_id")
        .agg(F.count("*").alias("rows"), F.count_if("is_rep").alias("flagged_rows"))
        .where(F.col("flagged_rows") != 1)
    )


def rep_products(ledger: Ledger) -> DataFrame:
    """Representative products as the rule editor lists them: normalised ID and
    the raw name cell (null kept)."""
    rows = catalog_src.conform_catalog(ledger.table("catalog_rows"))
    return rows.where("is_rep").select("product_id", "product_name").distinct()


def rule_orphans(ledger: Ledger) -> DataFrame:
    """Valid rules naming no catalogued product."""
    known = ledger.catalog.select("product_id").distinct()
    return ledger.rules.join(known, "product_id", "left_anti").select(
        "rule_file", "seq", "product_id", "start_date", "end_date", "value"
    )


def rule_conflict_audit(ledger: Ledger, period=RULE_PERIOD) -> DataFrame:
    """Product-days where the first and the last covering rule disagree.

    Rules are expanded only over the days of the period they cover, then
    aggregated per (rule file, product, day) with partial aggregation.
    """
    lo, hi = F.lit(period[0]), F.lit(period[1])
    rules = ledger.rules.where(
        (F.col("start_date") <= hi) & (F.col("end_date") >= lo) & (F.col("start_date") <= F.col("end_date"))
    )
    days = rules.select(
        "rule_file", "product_id", "seq", "value",
        F.explode(F.sequence(F.greatest("start_date", lo), F.least("end_date", hi))).alias("day"),
    )
    return (
        days.groupBy("rule_file", "product_id", "day")
        .agg(
            F.min_by("value", "seq").alias("first_value"),
            F.max_by("value", "seq").alias("last_value"),
            F.count("*").alias("covering"),
        )
        .where((F.col("covering") >= 2) & (F.col("first_value") != F.col("last_value")))
    )


def status_distribution(ledger: Ledger) -> DataFrame:
    """Order lines per claim status for each ready batch."""
    return (
        ledger.current_lines.where(F.col("claim_status").isNotNull())
        .groupBy(*BATCH, "claim_status")
        .agg(F.first("is_refund").alias("is_refund"), F.count("*").alias("lines"))
    )


def order_duplicate_audit(ledger: Ledger) -> DataFrame:
    """Per batch: lines, lines beyond the first per report key, repeated whole
    rows, and order-line numbers reused for different content."""
    lines = ledger.current_lines
    per_key = lines.groupBy(*BATCH, "product_id", "product_name", "option").agg(
        F.count("*").alias("n")
    )
    keys = per_key.groupBy(*BATCH).agg(
        F.sum("n").alias("lines"), F.count("*").alias("distinct_keys")
    )
    # Whole rows are compared by a SHA-256 digest of all their cells, so the
    # shuffle carries a short key instead of every cell (long notes included).
    raw_cols = ledger.table("order_lines").columns
    digest = F.sha2(F.to_json(F.struct(*raw_cols)), 256).alias("row_digest")
    whole = ledger.current_raw_lines.groupBy(*BATCH, digest, "order_line_no").agg(F.count("*").alias("n"))
    rows = whole.groupBy(*BATCH).agg(F.count("*").alias("distinct_rows"))
    reused = (
        whole.where(F.col("order_line_no").isNotNull())
        .groupBy(*BATCH, "order_line_no")
        .agg(F.count("*").alias("variants"))
        .where(F.col("variants") >= 2)
        .groupBy(*BATCH)
        .agg(F.count("*").alias("reused_line_ids"))
    )
    return (
        keys.join(rows, BATCH, "left")
        .join(reused, BATCH, "left")
        .select(
            *BATCH,
            "lines",
            (F.col("lines") - F.col("distinct_keys")).alias("extra_lines"),
            (F.col("lines") - F.col("distinct_rows")).alias("repeated_rows"),
            F.coalesce("reused_line_ids", F.lit(0).cast("bigint")).alias("reused_line_ids"),
        )
    )


def match_audit(ledger: Ledger, samples: int = SAMPLE_KEYS) -> DataFrame:
    """Per batch: option rows, exact matches, the fallback decision and final
    matches, with a few sample keys of each side when nothing matched.

    A ready batch without any option row counts 0 rows."""
    d = ledger.pairing.select(*BATCH).join(ledger.fallback, BATCH, "left")
    d = d.na.fill(0, ["rows", "exact_matched", "alt_matched"]).na.fill(False, ["fallback_used"])
    unmatched = d.where(F.col("exact_matched") == 0).select(*BATCH)
    ids = ledger.summary.join(unmatched, BATCH, "left_semi").select(*BATCH, "product_id").distinct()
    rank = F.row_number().over(Window.partitionBy(*BATCH).orderBy("product_id"))
    order_sample = (
        ids.withColumn("k", rank)
        .where(F.col("k") <= samples)
        .groupBy(*BATCH)
        .agg(F.sort_array(F.collect_list("product_id")).alias("order_sample"))
    )
    catalog_sample = (
        ledger.catalog.select("product_id").distinct().orderBy("product_id").limit(samples)
        .agg(F.sort_array(F.collect_list("product_id")).alias("catalog_sample"))
    )
    final = F.when(F.col("fallback_used"), F.col("alt_matched")).otherwise(F.col("exact_matched"))
    none = F.col("exact_matched") == 0
    return (
        d.join(order_sample, BATCH, "left")
        .crossJoin(F.broadcast(catalog_sample))
        .select(
            *BATCH, "rows", "exact_matched", "fallback_used", final.alias("final_matched"),
            F.when(none, F.coalesce("order_sample", F.array().cast("array<string>"))).alias("order_sample"),
            F.when(none, F.col("catalog_sample")).alias("catalog_sample"),
        )
    )


def fallback_batches(ledger: Ledger) -> DataFrame:
    """Batches priced by the product-level fallback."""
    return ledger.fallback.where("fallback_used").select(
        *BATCH, "rows", F.col("alt_matched").alias("priced_rows")
    )


def unpriced_options(ledger: Ledger) -> DataFrame:
    """Sold options that stay unpriced in reports, with the units affected."""
    known = ledger.catalog.select("product_id").distinct().withColumn("in_catalog", F.lit(True))
    return (
        ledger.store_report_flagged.where(~F.col("priced"))
        .groupBy("product_id", "option")
        .agg(
            F.count_distinct("store", "report_date").alias("batches"),
            F.count_distinct("store").alias("stores"),
            F.sum("quantity").alias("units"),
            F.min("report_date").alias("first_date"),
            F.max("report_date").alias("last_date"),
        )
        .join(known, "product_id", "left")
        .select(
            "product_id", "option", "batches", "stores", "units", "first_date", "last_date",
            F.coalesce("in_catalog", F.lit(False)).alias("in_catalog"),
        )
    )


def quantity_defaults_audit(ledger: Ledger) -> DataFrame:
    """Per batch: lines whose quantity was defaulted or is not positive."""
    defaulted = quantity_defaulted(F.col("qty_header"))
    qty = order_quantity(F.col("qty_header"))
    return ledger.current_raw_lines.groupBy(*BATCH).agg(
        F.count("*").alias("lines"),
        F.max(F.col("qty_header").isNull().cast("int")).alias("no_qty_header"),
        F.count_if(defaulted).alias("defaulted"),
        F.count_if(~defaulted & (qty <= 0)).alias("non_positive"),
    )


def product_name_variants(ledger: Ledger) -> DataFrame:
    """Products shown under several names within one batch."""
    named = ledger.current_lines.where(F.col("product_name").isNotNull()).select(
        *BATCH, "product_id", "product_name"
    ).distinct()
    per_batch = named.groupBy(*BATCH, "product_id").agg(F.count("*").alias("names_in_batch"))
    split = (
        per_batch.where(F.col("names_in_batch") >= 2)
        .groupBy("product_id")
        .agg(F.count("*").alias("batches_split"))
    )
    names = named.groupBy("product_id").agg(F.count_distinct("product_name").alias("names"))
    return split.join(names, "product_id").select("product_id", "names", "batches_split")


def seed_over_sales_audit(ledger: Ledger) -> DataFrame:
    """Report rows whose arranged purchases exceed the units kept."""
    kept = F.col("quantity") - F.col("refund_quantity")
    return ledger.store_report.where(F.col("seed_count") > kept).select(
        "store", "report_date", "product_id", "product_name", "option", "seed_count",
        kept.alias("kept_units"), "seed_amount", "net_revenue",
    )


# ---- jobs over the raw tables ------------------------------------------

def catalog_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One priced catalog row per product option, first sheet row winning."""
    return Ledger(spark, tables_dir, checkpoint=False).catalog


def rep_price_lookup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product's representative-option price."""
    return Ledger(spark, tables_dir, checkpoint=False).rep_prices


def rules_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid, typed promotion rules."""
    return Ledger(spark, tables_dir, checkpoint=False).rules


def rule_entry_rejects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule entries that validation skips, with the reason."""
    return rule_entry_rejects(Ledger(spark, tables_dir, checkpoint=False).table("rule_entries"))


def daily_rule_values_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reward and arranged-purchase count in force per sold product and day."""
    ledger = Ledger(spark, tables_dir)
    return resolve_rule_values(ledger.current_lines, ledger.rules)


def id_normalization_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw product ID texts and their canonical IDs."""
    return id_normalization_audit(Ledger(spark, tables_dir, checkpoint=False))


def option_normalization_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw option texts and their canonical options."""
    return option_normalization_audit(Ledger(spark, tables_dir, checkpoint=False))


def catalog_duplicate_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog keys held by several rows."""
    return catalog_duplicate_audit(Ledger(spark, tables_dir, checkpoint=False))


def catalog_cell_issues_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog rows with unusable cells."""
    return catalog_cell_issues(Ledger(spark, tables_dir, checkpoint=False))


def rep_flag_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products without exactly one representative option."""
    return rep_flag_audit(Ledger(spark, tables_dir, checkpoint=False))


def rep_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Representative products that carry product-level promotion costs."""
    return rep_products(Ledger(spark, tables_dir, checkpoint=False))


def rule_orphans_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid rules that name no catalogued product."""
    return rule_orphans(Ledger(spark, tables_dir, checkpoint=False))


def rule_conflict_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product-days where reports and the editor disagree on a rule value."""
    return rule_conflict_audit(Ledger(spark, tables_dir, checkpoint=False))


def status_distribution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per claim status per ready batch."""
    return status_distribution(Ledger(spark, tables_dir))


def order_duplicate_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated lines and reused order-line numbers per batch."""
    return order_duplicate_audit(Ledger(spark, tables_dir))


def match_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog match counts per batch."""
    return match_audit(Ledger(spark, tables_dir))


def fallback_batches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batches priced by the product-level fallback."""
    return fallback_batches(Ledger(spark, tables_dir))


def unpriced_options_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sold options that stay unpriced."""
    return unpriced_options(Ledger(spark, tables_dir))


def quantity_defaults_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Defaulted and non-positive quantities per batch."""
    return quantity_defaults_audit(Ledger(spark, tables_dir))


def product_name_variants_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products sold under several names in one batch."""
    return product_name_variants(Ledger(spark, tables_dir))


def seed_over_sales_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report rows with more arranged purchases than units kept."""
    return seed_over_sales_audit(Ledger(spark, tables_dir))
