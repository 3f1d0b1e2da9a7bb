"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

INPUT_TABLES = ("export_files", "order_lines", "catalog_rows", "rule_entries", "rule_edits")


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v + 0.0
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def as_multiset(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def compare(spark_df, tables_dir: str, sql: str, max_show: int = 5):
    """Return (ok, message): exact multiset equality of whole rows."""
    cols, d_rows = duckdb_rows(tables_dir, sql)
    s_cols = spark_df.columns
    if cols != s_cols:
        return False, f"columns differ: spark={s_cols} duckdb={cols}"
    s_rows = [tuple(r) for r in spark_df.collect()]
    a, b = as_multiset(s_rows), as_multiset(d_rows)
    if a == b:
        return True, f"{len(s_rows)} rows equal"
    only_s = list((a - b).elements())[:max_show]
    only_d = list((b - a).elements())[:max_show]
    return False, (
        f"spark {len(s_rows)} rows, duckdb {len(d_rows)} rows; "
        f"only in spark: {only_s}; only in duckdb: {only_d}"
    )
