"""The margin catalog: conform its cells, keep the first row per key and find
each product's representative price.

Sheet order is data here (the first row of a key sets the price, the last
flagged row sets the representative price), so every rule is written over the
explicit ``row_no`` column with ``min_by``/``max_by`` aggregations; these
aggregate partially on the map side and never depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.functions import normalize_id, normalize_option, parse_decimal, parse_rep_flag
from storeledger.sources.tables import require_columns

# Catalog columns without which no report can be priced.
REQUIRED_CATALOG_COLUMNS = ["product_no", "product_name", "sale_price", "margin_rate"]

CATALOG_COLUMNS = [
    "product_id", "option", "product_name", "unit_price", "margin_rate",
    "seed_unit_cost", "is_rep", "row_no",
]


def conform_catalog(catalog_rows: DataFrame, scope=()) -> DataFrame:
    """Typed catalog rows, one per sheet row, duplicates kept.

    Raises ``ValueError`` when a required column is missing. A missing option
    column means every row is option-less; a missing flag column means no row
    is representative; a missing unit-cost column means cost 0. ``scope`` names
    columns that keep several catalogs in one table apart.
    """
    require_columns(catalog_rows, REQUIRED_CATALOG_COLUMNS, "catalog")
    cols = set(catalog_rows.columns)
    option = F.col("option_info") if "option_info" in cols else F.lit(None).cast("string")
    flag = F.col("rep_flag") if "rep_flag" in cols else F.lit(None).cast("string")
    seed = F.col("seed_unit_cost") if "seed_unit_cost" in cols else F.lit(None).cast("string")
    return catalog_rows.select(
        *scope,
        normalize_id("product_no").alias("product_id"),
        normalize_option(option).alias("option"),
        F.col("product_name"),
        parse_decimal("sale_price").alias("unit_price"),
        parse_decimal("margin_rate").alias("margin_rate"),
        parse_decimal(seed).alias("seed_unit_cost"),
        parse_rep_flag(flag).alias("is_rep"),
        F.col("row_no").cast("bigint").alias("row_no"),
    )


def catalog_load(catalog_rows: DataFrame, scope=()) -> DataFrame:
    """One priced row per (product_id, option): the row with the smallest row_no."""
    rows = conform_catalog(catalog_rows, scope)
    fields = [c for c in CATALOG_COLUMNS if c not in ("product_id", "option")]
    first = F.min_by(F.struct(*fields), "row_no").alias("first")
    return rows.groupBy(*scope, "product_id", "option").agg(first).select(
        *scope, "product_id", "option", *[F.col(f"first.{c}").alias(c) for c in fields]
    )


def rep_price_lookup(catalog_rows: DataFrame, scope=()) -> DataFrame:
    """Representative price per product: sale price of the flagged row with the
    greatest row_no (before deduplication), 0 when unparseable."""
    rows = conform_catalog(catalog_rows, scope).where("is_rep")
    last = F.max_by(F.struct("unit_price", "row_no"), "row_no").alias("last")
    return rows.groupBy(*scope, "product_id").agg(last).select(
        *scope, "product_id",
        F.coalesce(F.col("last.unit_price"), F.lit(0.0)).alias("rep_price"),
        F.col("last.row_no").alias("rep_row_no"),
    )
