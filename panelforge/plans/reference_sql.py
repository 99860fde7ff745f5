"""DuckDB reference SQL for queries whose result can be stated in SQL.

Each `sql/<query>.sql` file states, independently of the Spark plan, what the query of
that name returns when the raw tables are registered as views under their own names.
The test suite runs both and compares them row by row.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"

ALL: dict[str, str] = {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
