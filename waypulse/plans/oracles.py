"""DuckDB statements of what the queries return, used as independent tests.

Each ``sql/<query>.sql`` file states one query's expected result over the
stored tables registered as views under their own names, for the default
reporting periods of :mod:`waypulse.plans.catalog`.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def load_oracles() -> dict[str, str]:
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(SQL_DIR.glob("*.sql"))}


ORACLE_SQL: dict[str, str] = load_oracles()
