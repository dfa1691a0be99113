"""Detect changes between consecutive fetches of a match page.

A page may be polled indefinitely, so its fetches are never collected into a single partition. They are numbered
across range partitions, and each is compared with the previous fetch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from whistlebook.codes import PLAYED_STATUS
from whistlebook.functions.nested import array_or_empty, struct_of, bind_once
from whistlebook.operators.generic.sequences import (
    with_lookback_columns,
    with_row_number,
    running_totals,
)
from whistlebook.operators.pages.extraction import with_page_fields
from whistlebook.operators.pages.match_document import document_fields, event_fields

# A change in any of these fields creates a new event version.
_VERSIONED_FIELDS = (
    "kind_id",
    "equipo_feed_id",
    "jugador_nombre",
    "minuto",
    "decision",
)


def status_observations(responses: DataFrame) -> DataFrame:
    """Extract the match status from each response that has one. Supports batch and streaming input."""
    pages = with_page_fields(responses, document_fields("status"))
    return pages.filter(F.col("status").isNotNull()).select(
        "url", "fetched_at", "seq", "status"
    )


def status_changes(observations: DataFrame) -> DataFrame:
    """Return each page's initial status and every later transition, given distinct `observations`."""
    return _changed_fetches(observations, "status").select(
        "url",
        "seq",
        F.col("fetched_at").alias("changed_at"),
        F.col("previous").alias("previous_status"),
        "status",
    )


def event_version_history(responses: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of the events on finished match pages, with each version's validity interval.

    A version opens at the first fetch that contains it and closes at the next one that does not. Only these changes
    are exploded, so polling an unchanged page adds negligible cost.
    """
    changes = (
        _changed_fetches(_snapshots(responses), "shown")
        .select(
            "url",
            "fetch_no",
            "fetched_at",
            F.inline(_diff_versions(array_or_empty("previous"), F.col("shown"))),
        )
        .select("url", "fetch_no", "fetched_at", "opens", "version.*")
    )
    event_key = ["url", "feed_event_id"]
    return (
        running_totals(
            changes, event_key, ["fetch_no", "opens"], {"version_no": F.col("opens")}
        )
        .withColumn("version_no", F.col("version_no").cast("int"))
        .groupBy(*event_key, "version_no", *_VERSIONED_FIELDS)
        .agg(
            F.min("fetched_at").alias("valid_from"),
            F.max(F.when(F.col("opens") == 0, F.col("fetched_at"))).alias("valid_to"),
        )
    )


def _snapshots(responses: DataFrame) -> DataFrame:
    """Return each distinct fetch of a finished match, with the first event version per non-null ID in `shown`."""
    tracked_fields = ("feed_event_id", *_VERSIONED_FIELDS)

    def with_sort_key(event: Column) -> Column:
        return struct_of(
            event_id=event.feed_event_id,
            position=event.event_pos,
            version=event.dropFields("event_pos"),
        )

    def deduplicate_by_id(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda item, index: ~item.event_id.eqNullSafe(
                F.get(ordered, index - 1).event_id
            ),
        )

    # Null IDs sort first and equal the null returned for index -1, so they are dropped too.
    versions = bind_once(
        F.sort_array(F.transform("events", with_sort_key)), deduplicate_by_id
    ).version
    return (
        with_page_fields(
            responses, document_fields("status", *event_fields(*tracked_fields))
        )
        .filter((F.col("status") == PLAYED_STATUS) & F.col("events").isNotNull())
        .select("url", "fetched_at", "seq", versions.alias("shown"))
        .distinct()
    )


def _diff_versions(before: Column, after: Column) -> Column:
    """Return the symmetric difference of two version arrays, with `opens` 1 if added in `after` and 0 if removed.

    Sorting makes versions present in both arrays adjacent. `array_except` would compare all pairs of structs.
    """

    def drop_unchanged(ordered: Column) -> Column:
        def differs(item: Column, neighbour_index: Column) -> Column:
            return ~item.version.eqNullSafe(F.get(ordered, neighbour_index).version)

        return F.filter(
            ordered,
            lambda item, index: differs(item, index - 1) & differs(item, index + 1),
        )

    closing = F.transform(
        before, lambda version: struct_of(version=version, opens=F.lit(0))
    )
    opening = F.transform(
        after, lambda version: struct_of(version=version, opens=F.lit(1))
    )
    return bind_once(F.sort_array(F.concat(closing, opening)), drop_unchanged)


def _changed_fetches(fetches: DataFrame, column: str) -> DataFrame:
    """Return the fetches where `column` differs from its `previous` value, with their per-page `fetch_no`."""
    numbered = with_row_number(fetches, ["url"], ["fetched_at", "seq"], "fetch_no")
    lagged = with_lookback_columns(
        numbered,
        ["url"],
        "fetch_no",
        1,
        lambda window: {"previous": F.lag(column).over(window)},
    )
    return lagged.filter(~F.col("previous").eqNullSafe(F.col(column)))
