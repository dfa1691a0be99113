"""Shared query helpers for reading inputs and creating scratch outputs."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from whistlebook.codes import DEFAULT_SOURCE
from whistlebook.operators.warehouse import staging
from whistlebook.session import apply_tuning
from whistlebook.sources.findings import FindingsStore
from whistlebook.sources.inputs import InputTables
from whistlebook.sources.scratch import new_scratch_path

# Pin the current time and season so that query results are reproducible.
AS_OF = datetime(2026, 4, 20, tzinfo=UTC)
CURRENT_SEASON = "2025-26"


def inputs(spark: SparkSession, data_dir: str) -> InputTables:
    """Apply session tuning and return the input tables in `data_dir`."""
    return InputTables(apply_tuning(spark), data_dir)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table by name."""
    return inputs(spark, data_dir).read(name)


def load_payloads(
    spark: SparkSession, data_dir: str, source: str = DEFAULT_SOURCE
) -> DataFrame:
    """Load the payloads for `source` from the input raw table."""
    return staging.scan_raw(table(spark, data_dir, "raw_partido"), source)


def create_findings_store(
    spark: SparkSession, folder: str | None = None
) -> FindingsStore:
    """Return a findings store in `folder`, or an empty one in scratch space by default."""
    return FindingsStore(spark, folder or new_scratch_path(spark, "findings"))
