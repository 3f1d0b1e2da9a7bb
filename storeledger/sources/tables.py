"""Readers for the raw input tables.

The landing folder is described by five Parquet tables that a collector
keeps up to date: one row per file arrival (``export_files``), the cells of
every order sheet (``order_lines``), the margin catalog sheet
(``catalog_rows``), the promotion rule entries (``rule_entries``) and the bulk
edits saved in the rule editor (``rule_edits``). Every cell is raw text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = ("export_files", "order_lines", "catalog_rows", "rule_entries", "rule_edits")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def require_columns(df: DataFrame, columns, what: str) -> None:
    """Fail fast when a required input column is missing (schema-only check)."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} is missing required columns: {', '.join(missing)}")
