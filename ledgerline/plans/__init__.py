"""Report and job plans: each builds a lazy DataFrame from the tables of a folder.

Beside several plans lies a ``<query>.sql`` file: the same result stated in
plain SQL over the raw tables, used to check the Spark plan against an
independent engine.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def reference_sql(name: str) -> str:
    """The plain-SQL statement of query ``name``."""
    return (_HERE / f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
