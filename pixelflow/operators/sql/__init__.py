"""Reference SQL (DuckDB dialect) stating what several reports return.

Each ``<report>.sql`` file is a plain SQL statement over the input tables
registered as views under their table names.  The test suite runs them next
to the Spark reports and compares the results.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
