"""DuckDB statements of what some queries return, for testing.

Each ``sql/NAME.sql`` file states, over views named after the input tables,
the rows that query ``NAME`` returns. They are single-node statements meant
for small test data; the library never runs them.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def expected_sql() -> dict[str, str]:
    """Query name -> DuckDB statement, for every query that has one."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
