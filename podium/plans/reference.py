"""Reference SQL for the jobs whose result plain SQL can state.

Each ``sql/<job>.sql`` file computes, in straightforward single-node SQL
(DuckDB dialect) over the tables registered as views under their names, the
same rows its job computes with Spark. The tests run both and compare.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str | None:
    """The reference SQL of job ``name``, or None when it has none."""
    path = resources.files("podium.plans").joinpath("sql", f"{name}.sql")
    if not path.is_file():
        return None
    return path.read_text()


def reference_sql_names() -> list[str]:
    folder = resources.files("podium.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
