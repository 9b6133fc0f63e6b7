"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each file is named for the job it describes and runs over views named like
the warehouse tables. The test suite compares the jobs with these queries.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))


def text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def all_sql() -> dict[str, str]:
    return {n: text(n) for n in names()}
