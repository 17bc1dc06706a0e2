"""Reference SQL kept beside the jobs.

Each ``sql/<name>.sql`` file states, in plain DuckDB-compatible SQL over the
stored tables (registered as views under their table names), what the job of
the same name returns.  The test suite runs both and compares them.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def reference_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
