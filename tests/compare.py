"""Test helpers for collecting results and comparing them with DuckDB reference queries."""

from __future__ import annotations

import json
from collections import Counter
from contextlib import redirect_stdout
from datetime import UTC, datetime
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from whistlebook.queries.crosscheck import build_crosscheck_sql
from whistlebook.sources.schemas import INPUT_SCHEMAS


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a small DataFrame as tuples of the given columns (default: all). Timestamps are timezone-aware."""
    return [
        tuple(row.values()) for row in df.select(*columns or "*").toArrow().to_pylist()
    ]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Like `collect_rows`, but sorted, with nulls first."""
    return sorted(
        collect_rows(df, *columns),
        key=lambda row: [(value is not None, value) for value in row],
    )


def executed_plan(df: DataFrame) -> str:
    """Execute a small query and return its final adaptive query execution (AQE) plan."""
    df.collect()
    with redirect_stdout(StringIO()) as plan:
        df.explain()
    return plan.getvalue().partition("== Initial Plan ==")[0]


def formatted_plan(df: DataFrame) -> str:
    """Return the formatted query plan, which shows scan filters without truncation."""
    with redirect_stdout(StringIO()) as plan:
        df.explain("formatted")
    return plan.getvalue()


def count_scanned_rows(df: DataFrame) -> int:
    """Execute a filtered scan and return the number of rows read from its files."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def run_reference_query(name: str, data_dir: str) -> pa.Table:
    """Run the DuckDB reference query `name` against the input tables in `data_dir`."""
    with duckdb.connect(
        config={"threads": 2, "memory_limit": "8GB", "temp_directory": ""}
    ) as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in INPUT_SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return connection.sql(build_crosscheck_sql(name)).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same schema and the same rows, counting duplicates and ignoring row order."""
    assert [(field.name, _normalize_type(field.type)) for field in actual.schema] == [
        (field.name, _normalize_type(field.type)) for field in expected.schema
    ], f"{actual.schema.types} != {expected.schema.types}"
    actual_counts = _count_rows(actual)
    expected_counts = _count_rows(expected)
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not (
        extra or missing
    ), f"{len(extra)} surplus: {extra[:2]}; {len(missing)} missing: {missing[:2]}"


def _normalize_type(arrow_type: pa.DataType) -> str:
    return (
        "timestamp"
        if pa.types.is_timestamp(arrow_type)
        else str(arrow_type).removeprefix("large_")
    )


def _count_rows(table: pa.Table) -> Counter:
    return Counter(
        tuple(_normalize_value(name, value) for name, value in row.items())
        for row in table.to_pylist()
    )


def _normalize_value(column: str, value: object) -> object:
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, datetime):
        return value.astimezone(UTC)
    if column == "payload_json" and value is not None:
        try:
            return json.dumps(json.loads(value), sort_keys=True)
        except ValueError:
            return value
    return value
