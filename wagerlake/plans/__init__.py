"""End-to-end jobs. Each ``run_*`` function takes a session and a folder of tables.

Next to the jobs lie ``<name>.sql`` files: DuckDB SQL that states, over the
same tables, what a job returns. The tests compare each job with its SQL.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The DuckDB statement of what job ``name`` returns."""
    return (_HERE / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
