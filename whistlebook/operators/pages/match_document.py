"""Field definitions for the match document. All of its JSON paths are defined in this module.

Jobs request fields by name: `events` selects the structured event feed with all its fields, while `events.minuto`
selects only that field of each event. Only the requested fields are parsed.
"""

from __future__ import annotations

from whistlebook.codes import MAIN_REFEREE_ROLE, SIDES, VIDEO_REFEREE_ROLE
from whistlebook.functions.json_fields import (
    DerivedField,
    Field,
    TimestampField,
    StructArrayField,
    StringArrayField,
    ScalarField,
)

_OFFICIALS = StructArrayField(
    "match.persons_role",
    {"role_id": ScalarField("role.id", "int"), "nombre": ScalarField("person.name")},
)


def _official_field(role_id: int) -> Field:
    """Build the name field for the official in a role. If the feed lists several, take the max for determinism."""
    return DerivedField(
        lambda officials: f"array_max(filter({officials}, member -> member.role_id = {role_id}).nombre)",
        [_OFFICIALS],
    )


def _team_fields(side: str) -> dict[str, Field]:
    team_path = f"match.{SIDES[side]}_team"
    return {
        f"equipo_{side}_feed_id": ScalarField(f"{team_path}.id", "bigint"),
        f"equipo_{side}_nombre": ScalarField(f"{team_path}.name"),
        f"equipo_{side}_apodo": ScalarField(f"{team_path}.nickname"),
        f"equipo_{side}_boundname": ScalarField(f"{team_path}.boundname"),
        f"equipo_{side}_shortname": ScalarField(f"{team_path}.shortname"),
    }


def _minute_with_clock_fallback(stated: str, clock: str) -> str:
    """Return SQL for the event minute. Some events omit it, so fall back to parsing the clock (e.g. 90+7)."""
    return f"coalesce({stated}, try_cast(substring_index({clock}, '+', 1) AS int))"


MATCH_FIELDS = {
    "feed_match_id": ScalarField("match.id", "bigint"),
    "slug": ScalarField("match.slug"),
    "fecha": TimestampField("match.date"),
    "status": ScalarField("match.status"),
    "jornada": ScalarField("match.gameweek.week", "smallint"),
    "temporada_opta_id": ScalarField("match.season.opta_id"),
    **{name: field for side in SIDES for name, field in _team_fields(side).items()},
    "arbitro_principal_nombre": _official_field(MAIN_REFEREE_ROLE),
    "arbitro_var_nombre": _official_field(VIDEO_REFEREE_ROLE),
}

EVENT_FIELDS = {
    "feed_event_id": ScalarField("id", "bigint"),
    "kind_id": ScalarField("match_event_kind.id", "int"),
    "kind_name": ScalarField("match_event_kind.name"),
    "kind_collection": ScalarField("match_event_kind.collection"),
    "equipo_feed_id": ScalarField("lineup.team.id", "bigint"),
    "jugador_nombre": ScalarField("lineup.person.name"),
    "minuto": DerivedField(
        _minute_with_clock_fallback,
        [ScalarField("minute", "int"), ScalarField("clock")],
    ),
    "clock": ScalarField("clock"),
    "period": ScalarField("period"),
    "decision": ScalarField("decision"),
}

COMMENT_FIELDS = {
    "kind_id": ScalarField("match_comment_kind.id", "int"),
    "content": ScalarField("content"),
    "time": ScalarField("time", "int"),
    "period": ScalarField("period"),
}

# Each side's starters, substitutes and coaching staff, such as `starts_local`.
LINEUP_FIELDS = {
    f"{lineup_group}_{side}": StringArrayField(
        f"data.lineups.{feed_side}.{lineup_group}"
    )
    for side, feed_side in SIDES.items()
    for lineup_group in ("starts", "subs", "staff")
}

# Fouls committed and won by each side, as reported in the site's statistics panel.
PANEL_FIELDS = {
    f"panel_fouls_{outcome}_{side}": ScalarField(
        f"data.stats.{feed_side}.fk_foul_{outcome}", "int"
    )
    for side, feed_side in SIDES.items()
    for outcome in ("lost", "won")
}

_FIELDS = {
    **MATCH_FIELDS,
    "officials": _OFFICIALS,
    "events": StructArrayField("events", EVENT_FIELDS, position="event_pos"),
    "comments": StructArrayField(
        "data.comments", COMMENT_FIELDS, position="comment_pos"
    ),
    **LINEUP_FIELDS,
    **PANEL_FIELDS,
}


def event_fields(*names: str) -> tuple[str, ...]:
    """Return the qualified names that select only the given event fields."""
    return tuple(f"events.{name}" for name in names)


def comment_fields(*names: str) -> tuple[str, ...]:
    """Return the qualified names that select only the given comment fields."""
    return tuple(f"comments.{name}" for name in names)


def document_fields(*names: str) -> dict[str, Field]:
    """Return the requested field definitions, keyed by output column name."""
    subfields_by_column: dict[str, list[str]] = {}
    for name in names:
        column, _, subfield = name.partition(".")
        subfields_by_column.setdefault(column, []).append(subfield)
    return {
        column: _FIELDS[column].only(subfields) if all(subfields) else _FIELDS[column]
        for column, subfields in subfields_by_column.items()
    }
