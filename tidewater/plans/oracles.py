"""Reference SQL (DuckDB dialect) stating what some jobs return, kept as ``.sql`` files beside the jobs.

The views the SQL reads are the tables by name.  Tests run the SQL and compare it with the job.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def sql(name: str) -> str:
    """The reference SQL stored in ``{name}.sql`` next to the job modules."""
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
