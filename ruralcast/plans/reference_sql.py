"""DuckDB reference SQL for the queries whose result plain SQL can state, read from ``sql/<query>.sql``.

Each statement runs over the raw tables registered as views under their own
names. Tests compare the Spark jobs with them.
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).with_name("sql")

ORACLE_SQL: dict[str, str] = {p.stem: p.read_text() for p in sorted(_DIR.glob("*.sql"))}
