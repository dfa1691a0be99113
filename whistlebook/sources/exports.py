"""Exports for consumers outside the warehouse. Each write to a directory supersedes its previous export."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from whistlebook.sources.versions import VersionLog

EXPORT_FORMATS = ("parquet", "json")

_PAGE_EXPORT_SCHEMA = "file_name string, kind string, fuente string, seq bigint, partido_natural_key string, content string"


def write_manifest(matches: DataFrame, folder: str) -> None:
    """Write matches as JSON Lines, one entry per row, with `slug`, `url` and, if present, `status`."""
    columns = [name for name in ("slug", "url", "status") if name in matches.columns]
    _write_export(matches.sparkSession, matches.select(*columns).write, folder, "json")


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported or hand-written manifest (one entry per line) into the `manifest_entries` schema."""
    latest_version = VersionLog(spark, path).current()
    lines = spark.read.schema("entry_json string").text(
        _export_path(path, latest_version["number"]) if latest_version else str(path)
    )
    return lines.filter(F.trim("entry_json") != "").select(
        F.monotonically_increasing_id().alias("entry_id"),
        F.lit(str(path)).alias("manifest"),
        "entry_json",
    )


def write_page_export(
    files: DataFrame, folder: str, file_format: str = "parquet"
) -> None:
    """Write the output of `export_files` in one of `EXPORT_FORMATS`, partitioned by kind and source."""
    _write_export(
        files.sparkSession,
        files.write.partitionBy("kind", "fuente"),
        folder,
        file_format,
    )


def read_page_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read the pages and payloads from the latest export in `folder`."""
    latest_version = VersionLog(spark, folder).current()
    if not latest_version:
        raise FileNotFoundError(f"No export has been written to {folder}")
    return spark.read.load(
        _export_path(folder, latest_version["number"]),
        latest_version["format"],
        _PAGE_EXPORT_SCHEMA,
    )


def _write_export(
    spark: SparkSession, writer: DataFrameWriter, folder: str, file_format: str
) -> None:
    version_log = VersionLog(spark, folder)
    version = version_log.claim()
    writer.save(_export_path(folder, version), file_format)
    version_log.commit(version, format=file_format)


def _export_path(folder: str, version: int) -> str:
    return f"{folder}/export-{version}"
