"""Crawl monitoring jobs: fetch outcomes and the capture latency of played matches."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from whistlebook.codes import PLAYED_STATUS
from whistlebook.functions.values import utc_hour
from whistlebook.operators.generic.skew import lookup_join
from whistlebook.operators.generic.tallies import apply_count_deltas
from whistlebook.operators.pages import discovery
from whistlebook.operators.pages.extraction import HTTP_OK, raw_records
from whistlebook.operators.pages.history import status_observations
from whistlebook.sources.lookups import build_pushdown_filter
from whistlebook.sources.scratch import materialize
from whistlebook.sources.tables import Transaction
from whistlebook.streaming.base import (
    COHORT,
    KeyedStreamJob,
    TableStreamJob,
    deduplicate_stream,
)

_OUTCOME_COLUMNS = (
    "n_network_failures",
    "n_http_errors",
    "n_next_data",
    "n_other_json",
    "n_no_json",
)

_TIMESTAMPS_SCHEMA = "listed_at timestamp_ltz, captured_at timestamp_ltz"
_MICROSECOND = timedelta(microseconds=1)
_CAPTURE_WINDOW_MICROS = timedelta(days=discovery.DEFAULT_LOOKBACK_DAYS) // _MICROSECOND
_MICROS_PER_SECOND = timedelta(seconds=1) // _MICROSECOND


class FetchHealthJob(TableStreamJob):
    """Counts responses by UTC hour and outcome. Late responses count towards the hour in which they were fetched."""

    reads = ("match_responses",)
    schemas = {
        "hours": f"hour_start timestamp_ltz, n_responses bigint, {', '.join(f'{name} bigint' for name in _OUTCOME_COLUMNS)}"
    }

    def prepare(self, responses: DataFrame) -> DataFrame:
        status = F.col("http_status")
        method = F.col("extraction_method")
        outcome = (
            F.when(status.isNull(), "n_network_failures")
            .when(status != HTTP_OK, "n_http_errors")
            .when(method == "next_data", "n_next_data")
            .when(method == "other_json_scripts", "n_other_json")
            .otherwise("n_no_json")
        )
        hour = utc_hour("fetched_at")
        return deduplicate_stream(
            raw_records(responses).select(
                "seq", hour.alias("hour_start"), outcome.alias("outcome")
            )
        )

    def apply(self, batch_df: DataFrame, txn: Transaction) -> None:
        deltas = batch_df.groupBy("hour_start").agg(
            F.count("*").alias("n_responses"),
            *(
                F.count_if(F.col("outcome") == name).alias(name)
                for name in _OUTCOME_COLUMNS
            ),
        )
        txn.upsert(
            "hours",
            apply_count_deltas(self.stored("hours"), ["hour_start"], deltas),
            ["hour_start"],
        )


class CaptureDelayJob(KeyedStreamJob):
    """Measures the delay from a match's first listing as played to the first fetch of its finished page.

    Only fetches within the lookback window count. Either stream may lag, and a late listing shifts the window, so
    all listings and captures are stored and each batch recomputes the delays of the matches it contains.
    """

    reads = ("result_pages", "match_responses")
    schemas = {
        "delays": f"slug string, {_TIMESTAMPS_SCHEMA}, delay_seconds bigint, {COHORT} string",
        "sightings": f"url string, slug string, {_TIMESTAMPS_SCHEMA}, {COHORT} string",
    }
    key, lookup_columns = "url", ("url", "slug")

    def observe(self, result_pages: DataFrame, responses: DataFrame) -> DataFrame:
        listed_matches = discovery.list_round_matches(
            discovery.parse_results_pages(result_pages), "fetched_at"
        )
        listings = discovery.filter_played(listed_matches).select(
            "url", "slug", F.col("fetched_at").alias("listed_at")
        )
        finished_df = status_observations(responses).filter(
            F.col("status") == PLAYED_STATUS
        )
        captures = finished_df.select("url", F.col("fetched_at").alias("captured_at"))
        return listings.unionByName(captures, allowMissingColumns=True)

    def revise(
        self, new_df: DataFrame, history_filter: Column, txn: Transaction
    ) -> None:
        existing_df = self.stored("sightings").filter(
            history_filter & build_pushdown_filter(new_df, "url")
        )
        observations = lookup_join(
            existing_df, new_df.select("url").distinct(), ["url"], "semi"
        ).unionByName(new_df)
        listings = (
            observations.dropna(subset="slug")
            .groupBy("url", "slug")
            .agg(F.min("listed_at").alias("listed_at"))
        )
        delay_micros = F.unix_micros("captured_at") - F.unix_micros("listed_at")
        delays = (
            lookup_join(
                observations.select("url", "captured_at", COHORT), listings, ["url"]
            )
            .groupBy("slug", "listed_at", COHORT)
            .agg(
                F.min(
                    F.when(
                        delay_micros.between(0, _CAPTURE_WINDOW_MICROS),
                        F.col("captured_at"),
                    )
                ).alias("captured_at")
            )
            .select(
                "slug",
                "listed_at",
                "captured_at",
                F.floor(delay_micros / _MICROS_PER_SECOND).alias("delay_seconds"),
                COHORT,
            )
        )
        delays = materialize(delays, "delays")
        txn.merge(
            "delays",
            delays,
            withdrawn=delays.select("slug"),
            among=history_filter & build_pushdown_filter(delays, "slug"),
        )
        txn.append("sightings", new_df)
