"""Reference SQL (DuckDB dialect) stating what several jobs return, one ``.sql`` file per job.

The tables are expected as views under their own names.  Tests run each
statement and compare it with the Spark job of the same name.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def _load() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}


REFERENCE_SQL: dict[str, str] = _load()
