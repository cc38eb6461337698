"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``sql/<name>.sql`` file is a complete statement over the helpline
tables registered as views under their own names.  Shared definitions
(cleaned tickets, the translation lookup, the block dimension, the
calendar and the mart rows) live in ``sql/_common.sql`` as CTEs and are
prepended.  Tests compare the Spark jobs with these statements.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def _read(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def statement(name: str) -> str:
    """The full statement for ``name``: common CTEs plus its own query."""
    body = _read(name).strip().rstrip(";")
    common = _read("_common").strip().rstrip(",").rstrip()
    return f"{common}\n{body}"


def names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql")
                  if not p.stem.startswith("_"))


def all_sql() -> dict[str, str]:
    return {n: statement(n) for n in names()}
