"""Helpers for relations defined in Spark SQL.

Catalog views must be defined as SQL text, so the staging and gold relations are queries over named inputs.
`with_ctes` binds those inputs to stored tables for a view, and `run_sql` binds them to DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def literal(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
    return f"'{escaped}'"


def bound(expr: str, **bindings: str) -> str:
    """Bind names to values in the SQL expression `expr`. Each value is evaluated once, however often it is used."""
    for name, value in reversed(bindings.items()):
        expr = f"transform(array({value}), {name} -> {expr})[0]"
    return expr


def rounded_rate(total: str, count: str) -> str:
    """Build SQL for `total / count` rounded half up to two decimals. Integer math makes 41/40 give 1.03, not 1.02."""
    return f"((200 * ({total}) + ({count})) DIV (2 * ({count}))) / 100D"


def with_ctes(query: str, **inputs: str) -> str:
    """Wrap `query` in a WITH clause that defines a CTE for each named SELECT statement in `inputs`."""
    ctes = ", ".join(f"{name} AS ({select})" for name, select in inputs.items())
    return f"WITH {ctes} SELECT * FROM ({query})"


def run_sql(query: str, **inputs: DataFrame) -> DataFrame:
    """Run `query`, binding each relation it reads to the DataFrame of the same name in `inputs`."""
    spark = next(iter(inputs.values())).sparkSession
    escaped_query = query.replace("{", "{{").replace("}", "}}")
    # `spark.sql` uncaches its DataFrame arguments when it is done with them, so pass equivalent copies instead.
    copies = {name: df.filter("true") for name, df in inputs.items()}
    return spark.sql(
        with_ctes(
            escaped_query, **{name: f"SELECT * FROM {{{name}}}" for name in inputs}
        ),
        **copies,
    )
