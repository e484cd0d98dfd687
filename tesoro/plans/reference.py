"""Reference SQL of the jobs that plain SQL can state, for checking results with another engine.

Each ``<job>.sql`` file beside the jobs computes the same table as the job of
that name, in DuckDB's dialect, over the input tables registered as views
under their own names.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def reference_names() -> list[str]:
    """Jobs with a reference SQL file."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def reference_sql(name: str) -> str:
    """The reference SQL of job ``name``."""
    return (_HERE / f"{name}.sql").read_text()
