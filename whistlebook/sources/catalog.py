"""Helpers for registering databases, tables and views in the Spark catalog."""

from __future__ import annotations

from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import SparkSession

from whistlebook.functions.sql import literal
from whistlebook.sources.folder import Folder


def create_namespace(spark: SparkSession, name: str, path: str) -> None:
    """Create a database at `path` if it does not exist. Raise `ValueError` if it exists at another location."""
    location = Folder(spark, path).uri
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {literal(location)}")
    actual_location = Folder(
        spark, unquote(spark.catalog.getDatabase(name).locationUri)
    ).uri
    if actual_location != location:
        raise ValueError(
            f"The database {name} belongs to {actual_location}, not to {location}"
        )


def register_parquet(
    spark: SparkSession, name: str, schema: str, path: str, flat: bool = False
) -> None:
    """Register the Parquet data at `path` as external table `name`. `flat` disables partition discovery."""
    location = literal(Folder(spark, path).uri)
    table_type = _get_table_type(spark, name)
    if table_type == "EXTERNAL":
        spark.sql(f"ALTER TABLE {name} SET LOCATION {location}")
        return
    if table_type == "VIEW":
        spark.sql(f"DROP VIEW {name}")
    spark.sql(
        f"CREATE TABLE {name} ({schema}) USING parquet OPTIONS (recursiveFileLookup {flat}) LOCATION {location}"
    )


def register_partitions(
    spark: SparkSession,
    name: str,
    schema: str,
    path: str,
    partition_columns: Iterable[str],
) -> None:
    """Register the `<path>/<column>=<value>/...` directories as partitions of table `name`, creating it if needed."""
    table_clauses = f"PARTITIONED BY ({', '.join(partition_columns)}) LOCATION {literal(Folder(spark, path).uri)}"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({schema}) USING parquet {table_clauses}"
    )
    spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")


def register_view(spark: SparkSession, name: str, query: str) -> None:
    """Create or replace view `name`. Drop any external table with that name first, leaving its data intact."""
    if _get_table_type(spark, name) == "EXTERNAL":
        spark.sql(f"DROP TABLE {name}")
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")


def _get_table_type(spark: SparkSession, name: str) -> str | None:
    return (
        spark.catalog.getTable(name).tableType
        if spark.catalog.tableExists(name)
        else None
    )
