"""DuckDB statements that state what a job returns over the same tables.

Each ``<job>.sql`` file beside the job modules is a statement over views
named after the tables, computed with the job's default parameters.  The
test suite runs them in DuckDB and compares their rows with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def statement(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def statement_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
