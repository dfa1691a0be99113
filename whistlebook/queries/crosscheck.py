"""DuckDB SQL reference implementations for cross-checking query results.

Each query module has a folder of the same name in `sql`. Each file is a single SELECT, named after its result, that
reads input tables or other such files; `sql/shared` holds intermediate steps that are not queries themselves. The
statements are plain relational SQL and share no code with the Spark jobs, so they provide an independent check.
"""

from __future__ import annotations

import re
from functools import cache
from importlib.resources import files

_RELATION_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")

# Queries that return the referee ranking after a job updates the raw table, mapped to that job in `raw_after_job`.
_RANKING_AFTER_JOB = {
    "backfill_to_ranking": "backfill",
    "weekly_refresh": "recent",
    "refresh_ranking_incrementally": "log",
}


@cache
def statements() -> dict[str, str]:
    """Load the text of all SQL statements, keyed by name."""
    sql_files = (
        file
        for folder in files(__package__).joinpath("sql").iterdir()
        for file in folder.iterdir()
    )
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8") for file in sql_files
    }


def has_crosscheck(name: str) -> bool:
    """Return whether a query has a SQL reference implementation. Estimates and fitted models do not."""
    return name in statements() or name in _RANKING_AFTER_JOB


def build_crosscheck_sql(name: str) -> str:
    """Build a self-contained SQL statement for a query. Each input table must exist as a view of the same name."""
    if name in _RANKING_AFTER_JOB:
        landed_sql = f"SELECT * FROM ({build_crosscheck_sql('raw_after_job')}) WHERE job = '{_RANKING_AFTER_JOB[name]}'"
        ranking_sql = build_crosscheck_sql("referee_ranking").replace(
            "FROM raw_partido", "FROM landed"
        )
        return f"WITH landed AS ({landed_sql})\nSELECT * FROM ({ranking_sql})"
    ctes = ",\n".join(
        f"{cte_name} AS (\n{statements()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


@cache
def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        relation
        for relation in _RELATION_REFERENCE_PATTERN.findall(statements()[name])
        if relation in statements()
    ]
    return list(
        dict.fromkeys(
            [
                *(
                    cte_name
                    for dep in direct_deps
                    for cte_name in _resolve_dependencies(dep)
                ),
                name,
            ]
        )
    )
