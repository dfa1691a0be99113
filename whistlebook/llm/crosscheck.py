"""DuckDB reference SQL for cross-checking the corpus queries, run against views named after the input tables."""

from __future__ import annotations

from importlib.resources import files


def statement(name: str) -> str:
    """Load the reference SQL for the query `name`."""
    return files(__package__).joinpath("sql", f"{name}.sql").read_text("utf-8")
