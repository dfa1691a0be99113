"""Column groups that extract each incident type from a match document, and expressions to aggregate them per match.

By default, an event group reads only the fields that identify its events. Pass `extra_fields` to keep more.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from whistlebook import codes
from whistlebook.functions.nested import (
    count_where,
    array_or_empty,
    struct_of,
    bind_once,
)
from whistlebook.functions.text import extract_announced_minutes, extract_team_mention
from whistlebook.operators.pages.match_document import comment_fields, event_fields


class ColumnGroup(NamedTuple):
    """Output columns of a parsed match, and the match document fields required to compute them."""

    reads: Sequence[str]
    columns: Mapping[str, Column]


def is_card(event: Column, *types: str) -> Column:
    """Check whether an event is a card of one of `types` (any type if omitted), regardless of its collection."""
    return event.kind_id.isin(
        [
            kind
            for kind, label in codes.CARD_TYPES.items()
            if label in types or not types
        ]
    )


def is_penalty(event: Column) -> Column:
    """Check whether an event is a penalty, scored or not."""
    collection = event.kind_collection
    kind = event.kind_id
    return reduce(
        or_,
        (
            (collection == name) & kind.isin(*kinds)
            for name, kinds in codes.PENALTY_KINDS.items()
        ),
    )


def is_review(event: Column) -> Column:
    """Check whether an event is a VAR review, including reviews of an unknown kind."""
    return event.kind_collection == codes.REVIEW_COLLECTION


def filter_comments_by_kind(kind: int) -> Column:
    """Filter a match document's comments to the given kind."""
    return F.filter(array_or_empty("comments"), lambda comment: comment.kind_id == kind)


def carried(*names: str) -> ColumnGroup:
    """Build a column group that passes match document fields through unchanged."""
    columns = (name.partition(".")[0] for name in names)
    return ColumnGroup(names, {column: F.col(column) for column in columns})


def build_cards_group(*extra_fields: str) -> ColumnGroup:
    """Build the `cards` column group from card events."""
    return _build_event_group(
        "cards", is_card, "kind_id", "equipo_feed_id", *extra_fields
    )


def build_penalties_group(*extra_fields: str) -> ColumnGroup:
    """Build the `penalties` column group from penalty events, including those with an unknown team."""
    return _build_event_group(
        "penalties",
        is_penalty,
        "kind_id",
        "kind_collection",
        "equipo_feed_id",
        *extra_fields,
    )


def build_reviews_group(*extra_fields: str) -> ColumnGroup:
    """Build the `reviews` column group from VAR review events."""
    return _build_event_group(
        "reviews", is_review, "kind_id", "kind_collection", "decision", *extra_fields
    )


def build_players_group() -> ColumnGroup:
    """Build the `players` column group from the distinct player names across all events."""
    return ColumnGroup(
        event_fields("jugador_nombre"),
        {"players": F.array_distinct("events.jugador_nombre")},
    )


def fouls() -> ColumnGroup:
    """Build the `fouls` column group: foul comment positions (`places`) grouped by team mention (`equipo_texto`).

    A match has dozens of fouls but only a few distinct mentions, so grouping here reduces downstream work.
    """

    def group_by_text(mentions: Column) -> Column:
        def collect_positions(text: Column) -> Column:
            matching_mentions = F.filter(
                mentions, lambda mention: mention.text.eqNullSafe(text)
            )
            return struct_of(equipo_texto=text, places=matching_mentions.place)

        return F.transform(F.array_distinct(mentions.text), collect_positions)

    mentions = F.transform(
        filter_comments_by_kind(codes.FOUL_COMMENT_KIND),
        lambda comment: struct_of(
            place=comment.comment_pos, text=extract_team_mention(comment.content)
        ),
    )
    return ColumnGroup(
        comment_fields("kind_id", "content"),
        {"fouls": bind_once(mentions, group_by_text)},
    )


def added_time() -> ColumnGroup:
    """Build the `added_time` column group: each announcement's `period` and `minutes` (null if unparseable)."""
    announcements = F.transform(
        filter_comments_by_kind(codes.ADDED_TIME_COMMENT_KIND),
        lambda comment: struct_of(
            period=comment.period, minutes=extract_announced_minutes(comment.content)
        ),
    )
    return ColumnGroup(
        comment_fields("kind_id", "content", "period"), {"added_time": announcements}
    )


def count_cards(*types: str, side: str | None = None) -> Column:
    """Count a match's `cards`, optionally filtered by card `types` and by the `side` that received them."""
    if side is None:
        return count_where("cards", lambda card: is_card(card, *types))
    team_feed_id = F.col(f"equipo_{side}_feed_id")
    return count_where(
        "cards",
        lambda card: is_card(card, *types) & (card.equipo_feed_id == team_feed_id),
    )


def build_added_time_columns() -> dict[str, Column]:
    """Build `minutos_primera` and `minutos_segunda`, the maximum `added_time` announced in each half of a match."""

    def max_minutes(period: str) -> Column:
        return F.array_max(
            F.filter(
                "added_time", lambda announcement: announcement.period == period
            ).minutes
        )

    return {
        "minutos_primera": max_minutes(codes.FIRST_HALF),
        "minutos_segunda": max_minutes(codes.SECOND_HALF),
    }


def _build_event_group(
    name: str, predicate: Callable[[Column], Column], *fields: str
) -> ColumnGroup:
    return ColumnGroup(
        event_fields(*fields),
        {name: F.filter(array_or_empty("events"), lambda event: predicate(event))},
    )
