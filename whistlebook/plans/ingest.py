"""Ingestion: select matches and upsert the latest response for each into the raw table.

HTTP requests are made elsewhere. Here, fetching a URL means looking it up in the response log.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from whistlebook.codes import DEFAULT_SOURCE
from whistlebook.operators.generic.skew import latest_per_key, lookup_join
from whistlebook.operators.pages import discovery, manifests
from whistlebook.plans.raw_table import RawTable
from whistlebook.sources.exports import read_manifest
from whistlebook.sources.findings import FindingsStore
from whistlebook.sources.inputs import InputTables
from whistlebook.sources.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
)

logger = logging.getLogger(__name__)


class EmptyWorkListError(RuntimeError):
    """Raised when a run selects no matches, which indicates wrong parameters or broken results pages."""


@dataclass(frozen=True)
class MatchSelection:
    """Criteria for selecting a run's matches. The first option set, in the order below, determines the `mode`.

    Attributes:
        whole_seasons: Select every round in each season's calendar.
        as_of: Select the rounds dated within the `days_back` days up to this timestamp.
        rounds: Select these rounds regardless of the calendar. Combined with a mode above, acts as a filter on it.
        manifest: Path to the manually maintained manifest used as the fallback. Defaults to `manifest_entries`.
        seasons: Limit discovery to these seasons, such as 2025-26. Defaults to all seasons.
        only_played: Limit discovery to finished matches.
    """

    whole_seasons: bool = False
    as_of: datetime | None = None
    days_back: int = discovery.DEFAULT_LOOKBACK_DAYS
    rounds: Sequence[int] = ()
    manifest: str | None = None
    seasons: Sequence[str] = ()
    only_played: bool = False

    @property
    def mode(self) -> Literal["season", "recent", "round", "manifest"]:
        if self.whole_seasons:
            return "season"
        if self.as_of is not None:
            return "recent"
        return "round" if self.rounds else "manifest"


DEFAULT_SELECTION = MatchSelection()


def ingest(
    inputs: InputTables,
    raw: RawTable,
    findings: FindingsStore,
    selection: MatchSelection = DEFAULT_SELECTION,
    source: str = DEFAULT_SOURCE,
) -> None:
    """Idempotently upsert the selected matches into the raw table, including failed fetches."""
    with scratch_scope(inputs.spark):
        raw.upsert(fetch_latest_responses(inputs, selection, findings), source)


def fetch_latest_responses(
    inputs: InputTables, selection: MatchSelection, findings: FindingsStore
) -> DataFrame:
    """Return the latest response, successful or not, for each selected match, with its slug from the work list.

    URLs that were never fetched are skipped and recorded as `missing_responses`. Responses are selected using only
    URLs and fetch order, and page bodies are read only from the `seq` range that covers the selected responses.

    Raises:
        EmptyWorkListError: If no match is selected.
    """
    responses = inputs.read("match_responses")
    latest = latest_per_key(
        responses.select("url", "fetched_at", "seq"), ["url"]
    ).select("url", "seq")
    work_list, metrics = materialize_with_metrics(
        lookup_join(
            build_work_list(inputs, selection, findings), latest, ["url"], "left"
        ),
        "work-list",
        matches=F.count("*"),
        first=F.min("seq"),
        last=F.max("seq"),
    )
    if not metrics["matches"]:
        raise EmptyWorkListError(f"No match to ingest for {selection}")
    logger.info("Selected %d matches in %s mode", metrics["matches"], selection.mode)
    findings.record(
        "missing_responses",
        work_list.filter(F.col("seq").isNull()).select("slug", "url"),
    )
    responses_in_range = responses.filter(
        F.col("seq").between(metrics["first"], metrics["last"])
    )
    return responses_in_range.drop("slug").join(work_list.select("seq", "slug"), "seq")


def build_work_list(
    inputs: InputTables, selection: MatchSelection, findings: FindingsStore
) -> DataFrame:
    """Return the selected matches' distinct `slug` and `url`, recording invalid entries as `rejected_manifests`."""
    if selection.mode == "manifest":
        path = selection.manifest
        entries = (
            read_manifest(inputs.spark, path)
            if path
            else inputs.read("manifest_entries")
        )
        invalid = findings.record(
            "rejected_manifests", manifests.find_invalid_entries(entries)
        )
        matches = manifests.normalize_manifest(
            manifests.filter_valid_manifests(entries, invalid)
        )
    else:
        matches = discover_matches(inputs.read("result_pages"), selection, findings)
    return matches.select("slug", "url").distinct()


def discover_matches(
    result_pages: DataFrame, selection: MatchSelection, findings: FindingsStore
) -> DataFrame:
    """Return the selected matches listed on the results pages, or the matches of every page if no mode is set.

    Invalid pages, matches without a slug and calendar gaps are recorded as `discovery_problems`.
    """
    uses_calendar = selection.mode in ("season", "recent")
    round_filter = (
        F.col("jornada").isin(*selection.rounds) if selection.rounds else F.lit(True)
    )
    if selection.seasons:
        result_pages = result_pages.filter(F.col("season").isin(*selection.seasons))
    if selection.rounds:
        required_rounds = (
            [*selection.rounds, discovery.CALENDAR_ROUND]
            if uses_calendar
            else list(selection.rounds)
        )
        result_pages = result_pages.filter(F.col("week").isin(required_rounds))
    pages = materialize(discovery.parse_latest_pages(result_pages), "pages")

    problems = [discovery.find_page_errors(pages)]
    if uses_calendar:
        problems += [
            discovery.find_missing_calendars(pages, pages),
            discovery.find_missing_rounds(pages).filter(round_filter),
        ]
    findings.record("discovery_problems", reduce(DataFrame.unionByName, problems))

    if selection.mode == "season":
        matches = discovery.list_season_matches(pages)
    elif selection.mode == "recent":
        matches = discovery.list_recent_matches(
            pages, selection.as_of, selection.days_back
        )
    else:
        matches = discovery.list_round_matches(pages)
    return (
        discovery.filter_played(matches) if selection.only_played else matches
    ).filter(round_filter)
