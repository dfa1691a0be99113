"""Queries over fetched pages and match lists."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from whistlebook.operators.pages import discovery, extraction, manifests
from whistlebook.operators.pages.discovery import DEFAULT_LOOKBACK_DAYS
from whistlebook.plans.dry_run import dry_run
from whistlebook.plans.ingest import MatchSelection, discover_matches
from whistlebook.queries.common import AS_OF, create_findings_store, table
from whistlebook.sources.exports import (
    read_manifest,
    read_page_export,
    write_manifest,
    write_page_export,
)
from whistlebook.sources.scratch import materialize, new_scratch_path

_ALL_PLAYED = MatchSelection(whole_seasons=True, only_played=True)


def extract_embedded_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all valid JSON blobs embedded in the fetched match pages."""
    return extraction.extract_embedded_json(table(spark, data_dir, "match_responses"))


def build_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a raw record for each response, with its provenance, HTML and extracted payload."""
    return extraction.build_raw_records(table(spark, data_dir, "match_responses"))


def profile_payload_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the JSON blobs in each fetched page, with their types and top-level keys."""
    return extraction.profile_payload_keys(table(spark, data_dir, "match_responses"))


def ingest_dry_run(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export all fetched pages and payloads to `folder` with sanitized file names, and list the exported files."""
    folder = folder or new_scratch_path(spark, "export")
    dry_run(table(spark, data_dir, "match_responses"), folder)
    return _list_exported_files(spark, folder).drop("fuente")


def export_raw(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export the pages and payloads of every source in the raw table to `folder`, and list the exported files."""
    folder = folder or new_scratch_path(spark, "export")
    raw_df = table(spark, data_dir, "raw_partido").withColumnRenamed("id", "seq")
    write_page_export(extraction.export_stored_files(raw_df), folder)
    return _list_exported_files(spark, folder).withColumnRenamed("seq", "id")


def normalize_manifest(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Normalize hand-written manifest entries to slug and URL. Flag invalid entries, or raise if `strict`."""
    return manifests.normalize_manifest(
        table(spark, data_dir, "manifest_entries"), strict
    )


def list_round_matches(
    spark: SparkSession, data_dir: str, only_played: bool = False
) -> DataFrame:
    """List the matches on the latest results page of each round."""
    return _run_discovery(spark, data_dir, MatchSelection(only_played=only_played))


def filter_played(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the finished matches from the results pages."""
    return list_round_matches(spark, data_dir, only_played=True)


def list_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rounds in each season's calendar. Record seasons without a parseable calendar as findings."""
    result_pages = table(spark, data_dir, "result_pages")
    pages = materialize(
        discovery.parse_latest_pages(
            result_pages.filter(F.col("week") == discovery.CALENDAR_ROUND)
        ),
        "pages",
    )
    create_findings_store(spark).record(
        "discovery_problems", discovery.find_missing_calendars(pages, result_pages)
    )
    return discovery.list_rounds(pages)


def list_season_matches(
    spark: SparkSession, data_dir: str, only_played: bool = False
) -> DataFrame:
    """List the matches to backfill, covering every round in each season's calendar."""
    return _run_discovery(
        spark, data_dir, MatchSelection(whole_seasons=True, only_played=only_played)
    )


def list_recent_matches(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    days_back: int = DEFAULT_LOOKBACK_DAYS,
) -> DataFrame:
    """List the played matches for the weekly run, from rounds dated within the lookback window."""
    return _run_discovery(
        spark,
        data_dir,
        MatchSelection(as_of=as_of, days_back=days_back, only_played=True),
    )


def export_manifest(
    spark: SparkSession, data_dir: str, selection: MatchSelection = _ALL_PLAYED
) -> DataFrame:
    """Write discovered matches (default: all played) to a manifest, and read it back as the ingest job would."""
    folder = new_scratch_path(spark, "manifest")
    write_manifest(_run_discovery(spark, data_dir, selection), folder)
    entries = manifests.normalize_manifest(
        read_manifest(spark, folder), extra_members=["status"]
    )
    return entries.select("slug", "url", "status", "is_valid")


def _run_discovery(
    spark: SparkSession, data_dir: str, selection: MatchSelection
) -> DataFrame:
    return discover_matches(
        table(spark, data_dir, "result_pages"), selection, create_findings_store(spark)
    )


def _list_exported_files(spark: SparkSession, folder: str) -> DataFrame:
    html_md5 = F.when(F.col("kind") == "html", F.md5("content")).alias("html_md5")
    return read_page_export(spark, folder).select(
        "fuente", "file_name", "kind", "seq", "partido_natural_key", html_md5
    )
