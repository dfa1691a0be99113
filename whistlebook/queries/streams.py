"""Queries that run each streaming job until all available input is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from whistlebook.plans.raw_table import compute_fingerprints
from whistlebook.queries.common import inputs
from whistlebook.sources.scratch import new_scratch_path
from whistlebook.streaming.base import StreamJob
from whistlebook.streaming.crawl import CaptureDelayJob, FetchHealthJob
from whistlebook.streaming.landing import RawLandingJob
from whistlebook.streaming.matches import (
    NewIncidentsJob,
    RefereeTotalsJob,
    StatusChangesJob,
)


def stream_raw_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the response stream into a raw table and return its row fingerprints."""
    return compute_fingerprints(_run_stream_job(RawLandingJob, spark, data_dir))


def stream_referee_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running totals of cards and VAR overturns per referee and season."""
    return _run_stream_job(RefereeTotalsJob, spark, data_dir)


def stream_new_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all cards, penalties and VAR reviews seen in the stream, deduplicated."""
    return _run_stream_job(NewIncidentsJob, spark, data_dir)


def stream_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return when each match was first seen as postponed, in progress or finished."""
    return _run_stream_job(StatusChangesJob, spark, data_dir)


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fetch failures and extraction outcomes by hour."""
    return _run_stream_job(FetchHealthJob, spark, data_dir)


def stream_capture_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the capture delay for each played match and identify missed matches."""
    return _run_stream_job(CaptureDelayJob, spark, data_dir)


def _run_stream_job(
    job: type[StreamJob], spark: SparkSession, data_dir: str
) -> DataFrame:
    streams = map(inputs(spark, data_dir).stream, job.reads)
    return job(spark, new_scratch_path(spark, "stream")).catch_up(*streams)
