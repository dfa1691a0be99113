"""Batch jobs that write data: the four ingestion modes, publishing, and full and incremental refreshes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from whistlebook.operators.analysis.identity import keyed_identity_groups
from whistlebook.operators.pages.discovery import DEFAULT_LOOKBACK_DAYS
from whistlebook.operators.warehouse.reports import add_leaderboard_positions
from whistlebook.plans import refresh
from whistlebook.plans.incremental import PROFILE_PAGES, RANKING
from whistlebook.plans.ingest import MatchSelection, ingest
from whistlebook.plans.raw_table import RawTable, compute_fingerprints
from whistlebook.plans.reconciled import publish_reconciled
from whistlebook.plans.reextraction import rebuild_payloads
from whistlebook.plans.trial import run_trial_update
from whistlebook.plans.warehouse import Warehouse
from whistlebook.plans.weekly_landing import land_by_week
from whistlebook.queries.common import (
    AS_OF,
    CURRENT_SEASON,
    inputs,
    create_findings_store,
    table,
)
from whistlebook.sources.schemas import RAW_KEY
from whistlebook.sources.scratch import materialize, new_scratch_path

_ONE_WEEK_AGO = AS_OF - timedelta(weeks=1)


def upsert_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the full response log into the raw table and return its row fingerprints."""
    raw = _copy_raw_table(spark, data_dir)
    raw.upsert(table(spark, data_dir, "match_responses"))
    return compute_fingerprints(raw.read())


def land_and_identify(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Upsert all responses and return each raw row's stable id and its group of rows for the same match.

    The table is stored in `folder`, if given. Ids are stable across reruns in that folder, even after an interruption.
    """
    raw = _copy_raw_table(spark, data_dir, folder)
    raw.upsert(table(spark, data_dir, "match_responses"))
    max_existing_id = table(spark, data_dir, "raw_partido").agg(F.max("id")).scalar()
    is_new = F.coalesce(F.col("id") > max_existing_id, F.lit(True)).alias("is_new")
    groups = keyed_identity_groups(raw.read(), "fetched_at")
    return groups.select(
        *RAW_KEY, "id", "fetched_at", is_new, "group_id", "group_size", "group_key"
    )


def land_weekly_batches(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Land responses in weekly batches and return the merge effect and resulting row state per week and key.

    The table is stored in `folder`, if given, alongside this log and each week's rewrite metrics.
    """
    raw = _copy_raw_table(spark, data_dir, folder)
    return land_by_week(raw, table(spark, data_dir, "match_responses")).keys.drop(
        "fuente"
    )


def ingest_season(
    spark: SparkSession, data_dir: str, seasons: Sequence[str] = ()
) -> DataFrame:
    """Ingest every played match in `seasons` (all by default) and return the raw table's fingerprints."""
    return _run_ingest(
        spark,
        data_dir,
        MatchSelection(whole_seasons=True, seasons=seasons, only_played=True),
    )


def ingest_recent(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    days_back: int = DEFAULT_LOOKBACK_DAYS,
) -> DataFrame:
    """Ingest played matches from rounds within the lookback window and return the raw table's fingerprints."""
    return _run_ingest(
        spark,
        data_dir,
        MatchSelection(as_of=as_of, days_back=days_back, only_played=True),
    )


def ingest_round(
    spark: SparkSession,
    data_dir: str,
    season: str = CURRENT_SEASON,
    number: int = 1,
    only_played: bool = False,
) -> DataFrame:
    """Ingest one round (the current season's first by default) and return the raw table's fingerprints."""
    return _run_ingest(
        spark,
        data_dir,
        MatchSelection(rounds=[number], seasons=[season], only_played=only_played),
    )


def ingest_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the matches in all valid, manually maintained manifests and return the raw table's fingerprints."""
    return _run_ingest(spark, data_dir, MatchSelection())


def reextract_stored_pages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Rebuild the raw table in `folder` from its stored pages and return each row's payload re-extraction outcome."""
    warehouse = _create_warehouse(spark, folder)
    return rebuild_payloads(
        table(spark, data_dir, "raw_partido"), warehouse.raw, warehouse.findings
    )


def publish_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staging, silver and gold layers from the raw table and return each relation's row count."""
    warehouse = _create_warehouse(spark)
    warehouse.publish(inputs(spark, data_dir))
    return warehouse.inventory()


def publish_methodology(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Publish a warehouse in `folder`, then store and return its ranking's coverage per season."""
    warehouse = _create_warehouse(spark, folder)
    warehouse.publish(inputs(spark, data_dir))
    return warehouse.publish_methodology()


def backfill_to_ranking(
    spark: SparkSession,
    data_dir: str,
    seasons: Sequence[str] = (),
    rounds: Sequence[int] = (),
) -> DataFrame:
    """Backfill an empty warehouse with all played matches, run its data tests and return the ranking."""
    warehouse = _create_warehouse(spark)
    refresh.backfill(inputs(spark, data_dir), warehouse, seasons, rounds)
    return warehouse.relation("v_ranking_arbitro")


def weekly_refresh(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    days_back: int = DEFAULT_LOOKBACK_DAYS,
) -> DataFrame:
    """Ingest recent rounds into the existing raw table, rebuild and test the warehouse, and return the ranking."""
    warehouse = _create_warehouse(spark)
    warehouse.raw.load(table(spark, data_dir, "raw_partido"))
    refresh.weekly_refresh(inputs(spark, data_dir), warehouse, as_of, days_back)
    return warehouse.relation("v_ranking_arbitro")


def refresh_ranking_incrementally(
    spark: SparkSession, data_dir: str, cut: datetime = _ONE_WEEK_AGO
) -> DataFrame:
    """Build the warehouse, apply the responses fetched before `cut` and then the rest, and return the stored ranking."""
    warehouse = _create_warehouse(spark)
    warehouse.raw.load(table(spark, data_dir, "raw_partido"))
    warehouse.update()
    for batch in _split_responses(spark, data_dir, cut):
        warehouse.update(batch)
    return warehouse.silver.read(RANKING)


def serve_fresh_results(
    spark: SparkSession, data_dir: str, cut: datetime = _ONE_WEEK_AGO
) -> DataFrame:
    """Return snapshots of the profile pages and leaderboard positions after publishing and after each of two updates."""
    warehouse = _create_warehouse(spark)

    def take_snapshot(state_no: int) -> DataFrame:
        ranking = materialize(warehouse.relation("v_ranking_arbitro"), "ranking")
        return add_leaderboard_positions(
            warehouse.silver.read(PROFILE_PAGES), ranking
        ).select(F.lit(state_no).alias("state_no"), "*")

    warehouse.raw.load(table(spark, data_dir, "raw_partido"))
    warehouse.publish()
    warehouse.publish_profiles()
    snapshots = [take_snapshot(0)]
    for batch in _split_responses(spark, data_dir, cut):
        warehouse.update(batch)
        snapshots.append(take_snapshot(len(snapshots)))
    return reduce(DataFrame.union, snapshots)


def trial_update_diff(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Merge all responses into a trial warehouse in `folder`, test it, and return the silver rows added or removed."""
    published_warehouse = _create_warehouse(spark)
    published_warehouse.publish(inputs(spark, data_dir))
    return run_trial_update(
        published_warehouse,
        _create_warehouse(spark, folder),
        table(spark, data_dir, "match_responses"),
    )


def reconcile_and_rank(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Publish a warehouse in `folder` with deduplicated matches, events and referees, and return its ranking."""
    return publish_reconciled(
        table(spark, data_dir, "raw_partido"), _create_warehouse(spark, folder)
    )


def _copy_raw_table(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> RawTable:
    raw = RawTable(spark, folder or new_scratch_path(spark, "raw"))
    if not raw.version():
        raw.load(table(spark, data_dir, "raw_partido"))
    return raw


def _run_ingest(
    spark: SparkSession, data_dir: str, selection: MatchSelection
) -> DataFrame:
    raw = _copy_raw_table(spark, data_dir)
    ingest(inputs(spark, data_dir), raw, create_findings_store(spark), selection)
    return compute_fingerprints(raw.read())


def _split_responses(
    spark: SparkSession, data_dir: str, cut: datetime
) -> list[DataFrame]:
    responses = table(spark, data_dir, "match_responses")
    return [
        responses.filter(F.col("fetched_at") < cut),
        responses.filter(F.col("fetched_at") >= cut),
    ]


def _create_warehouse(spark: SparkSession, folder: str | None = None) -> Warehouse:
    return Warehouse(
        spark,
        folder or new_scratch_path(spark, "warehouse"),
        prefix=f"scratch_{uuid4().hex[:12]}_",
    )
