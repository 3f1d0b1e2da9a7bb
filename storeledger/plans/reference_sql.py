"""Plain-SQL statements of what the jobs compute, for checking them.

Each ``<query>.sql`` file beside the job modules holds the final part of a
DuckDB statement; :func:`reference_sql` prefixes it with the shared common
table expressions of ``ledger_base.sql``. The statements read the raw tables
as views named ``export_files``, ``order_lines``, ``catalog_rows``,
``rule_entries`` and ``rule_edits``.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_BASE = "ledger_base.sql"


def reference_sql_names() -> list[str]:
    """Names of the queries that have a reference statement."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.name != _BASE)


def reference_sql(name: str) -> str:
    """The complete reference statement of one query."""
    base = (_HERE / _BASE).read_text(encoding="utf-8")
    body = (_HERE / f"{name}.sql").read_text(encoding="utf-8")
    return f"WITH\n{base}\n{body}"
