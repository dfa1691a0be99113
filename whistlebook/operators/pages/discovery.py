"""Discover matches from the stored results pages, one page per competition, season and round."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from whistlebook.codes import MATCH_URL_PREFIX, PLAYED_STATUS
from whistlebook.functions.json_fields import (
    TimestampField,
    PresenceField,
    StructArrayField,
    ScalarField,
)
from whistlebook.functions.nested import array_or_empty
from whistlebook.operators.generic.skew import latest_per_key
from whistlebook.operators.pages.extraction import HTTP_OK, with_page_fields

SEASON_KEY = ["competition", "season"]
ROUND_KEY = [*SEASON_KEY, "jornada"]
DEFAULT_LOOKBACK_DAYS = 14

# Every page includes its season's calendar; the first round's copy is the source of truth.
CALENDAR_ROUND = 1

_PAGE_FIELDS = {
    "has_data": PresenceField(),
    "matches": StructArrayField(
        "matches", {"slug": ScalarField("slug"), "status": ScalarField("status")}
    ),
    "calendar": StructArrayField(
        "gameweekList",
        {
            "round_id": ScalarField("id", "bigint"),
            "week": ScalarField("week", "int"),
            "round_date": TimestampField("date"),
        },
    ),
}


def parse_results_pages(result_pages: DataFrame) -> DataFrame:
    """Parse results pages from a batch or streaming DataFrame.

    `fault` holds the failure reason and is null for valid pages. Invalid pages have no `matches`. `jornada` is the
    requested round, regardless of the page content, and `calendar` is only populated for `CALENDAR_ROUND`.
    """
    status = F.col("http_status")
    failure_reason = (
        F.when(status.isNull(), "network_failure")
        .when(status != HTTP_OK, F.format_string("http_%d", status))
        .when(~F.col("has_data"), "no_page_data")
    )
    return with_page_fields(result_pages, _PAGE_FIELDS, F.col("html")).select(
        *SEASON_KEY,
        F.col("week").alias("jornada"),
        "fetched_at",
        failure_reason.alias("fault"),
        F.when(status == HTTP_OK, F.col("matches")).alias("matches"),
        F.when(F.col("week") == CALENDAR_ROUND, F.col("calendar")).alias("calendar"),
    )


def parse_latest_pages(result_pages: DataFrame) -> DataFrame:
    """Parse the latest fetch of each round's page, with no fallback to an older fetch if it is invalid."""
    return parse_results_pages(
        latest_per_key(result_pages, [*SEASON_KEY, "week"], arrival="page_seq")
    )


def list_round_matches(pages: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per match listing on a valid page, keeping the page columns in `extra_cols`."""
    return (
        pages.select(*ROUND_KEY, *extra_cols, F.inline_outer("matches"))
        .filter(F.col("slug").isNotNull())
        .select(
            *ROUND_KEY,
            "slug",
            F.concat(F.lit(MATCH_URL_PREFIX), "slug").alias("url"),
            "status",
            *extra_cols,
        )
    )


def list_rounds(pages: DataFrame) -> DataFrame:
    """Explode each season's calendar into one row per listed round, with its ID, number (`week`) and date."""
    return pages.select(*SEASON_KEY, F.inline("calendar"))


def filter_played(matches: DataFrame) -> DataFrame:
    """Keep only finished matches. A past kick-off is not enough, since matches can be delayed or suspended."""
    return matches.filter(F.col("status") == PLAYED_STATUS)


def list_season_matches(pages: DataFrame) -> DataFrame:
    """Return the backfill work list: the matches of every round in each season's calendar."""
    return _matches_for_rounds(list_rounds(pages), pages)


def list_recent_matches(
    pages: DataFrame, as_of: datetime, lookback_days: int = DEFAULT_LOOKBACK_DAYS
) -> DataFrame:
    """Return the weekly work list: the matches of rounds dated from `lookback_days` before `as_of` through `as_of`.

    A naive `as_of` is interpreted as UTC.
    """
    as_of_utc = as_of.astimezone(UTC) if as_of.tzinfo else as_of.replace(tzinfo=UTC)
    is_recent = F.col("round_date").between(
        as_of_utc - timedelta(days=lookback_days), as_of_utc
    )
    return _matches_for_rounds(list_rounds(pages).filter(is_recent), pages)


def find_page_errors(pages: DataFrame) -> DataFrame:
    """Return one error row per invalid page and per listed match without a slug."""
    slug_errors = F.transform(
        array_or_empty("matches.slug"), lambda slug: F.when(slug.isNull(), "no_slug")
    )
    errors = F.array_compact(F.array_append(slug_errors, F.col("fault")))
    return pages.select(*ROUND_KEY, F.explode(errors).alias("problem"))


def find_missing_calendars(pages: DataFrame, seasons: DataFrame) -> DataFrame:
    """Return the `seasons` whose calendar page is missing from `pages` or contains no calendar."""
    calendar_pages = pages.filter(F.col("calendar").isNotNull())
    missing = (
        seasons.select(*SEASON_KEY).distinct().join(calendar_pages, SEASON_KEY, "anti")
    )
    return missing.withColumns(
        {"jornada": F.lit(CALENDAR_ROUND), "problem": F.lit("no_calendar")}
    )


def find_missing_rounds(pages: DataFrame) -> DataFrame:
    """Return the calendar rounds that have no valid page."""
    expected = _round_keys(list_rounds(pages)).distinct()
    missing = expected.join(pages.filter(F.col("fault").isNull()), ROUND_KEY, "anti")
    return missing.withColumn("problem", F.lit("no_good_page"))


def _round_keys(rounds: DataFrame) -> DataFrame:
    return rounds.select(*SEASON_KEY, F.col("week").alias("jornada"))


def _matches_for_rounds(rounds: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the matches of the given calendar rounds. Duplicate rounds produce duplicate matches."""
    return list_round_matches(pages.join(_round_keys(rounds), ROUND_KEY))
