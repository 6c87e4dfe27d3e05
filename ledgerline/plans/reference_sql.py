"""Plain SQL statements of what some queries return, for cross-checking on another engine.

Each ``sql/<query>.sql`` file reads the input tables by name and states the
query's result in standard SQL (DuckDB dialect). They are test oracles, not
used by the jobs.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def available() -> list[str]:
    """Names of the queries that have a reference statement."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def load(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()
