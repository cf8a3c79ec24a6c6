"""Reference SQL of the jobs whose result plain SQL can state, one ``.sql`` file per job.

The files sit in ``sql/`` beside the jobs and are written for DuckDB over the
archive tables registered as views under their table names. Tests run both
sides on small archives and compare.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}


ORACLE_SQL = reference_sql()
