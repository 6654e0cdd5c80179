"""Reference SQL for the operators, one DuckDB query per file.

Each file states what an operator returns over tables registered as views
under their own names, written in the plain join-then-aggregate form so
that it checks the operators' pre-aggregation. Tests compare both.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL text of ``<name>.sql`` in this folder."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of all reference queries in this folder."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))
