"""Reference SQL for queries whose result plain SQL can state.

Each ``sql/<query>.sql`` file is DuckDB SQL over the raw tables, registered
as views under their table names. Tests run the query and its SQL on the
same tables and compare the results.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def oracle_queries() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
