"""Data quality rules for the warehouse and its inputs."""

from __future__ import annotations

from whistlebook import codes
from whistlebook.operators.quality.data_tests import (
    AcceptedValues,
    NotNull,
    Relationship,
    Rule,
    Unique,
)


def _table(
    relation: str,
    owner_column: str,
    unique_keys: tuple[str, ...] = (),
    required: tuple[str, ...] = (),
) -> list[Rule]:
    """Build not-null and unique rules for each column in `unique_keys`, and not-null rules for `required` columns."""
    not_null_rules = [
        NotNull(relation, column, owner_column) for column in unique_keys + required
    ]
    return [*not_null_rules, *(Unique(relation, column) for column in unique_keys)]


def _event_table_rules(relation: str, *required: str) -> list[Rule]:
    """Build the rules for a fact table with one row per feed event."""
    table_rules = _table(
        relation,
        "partido_id",
        (f"{relation}_id", "feed_event_id"),
        ("partido_id", *required),
    )
    return [*table_rules, Relationship(relation, "partido_id", "partido", "partido_id")]


def _distinct_labels(code_table: dict) -> tuple[str, ...]:
    return tuple(dict.fromkeys(code_table.values()))


# Composite unique key of a match. The main referee is not required because the site sometimes omits it.
_FIXTURE_KEY = ("temporada_id", "jornada", "equipo_local_id", "equipo_visitante_id")

# Rules that a published warehouse must satisfy.
WAREHOUSE_RULES: tuple[Rule, ...] = (
    NotNull("raw_partido", "partido_natural_key", owner="id"),
    *_table("temporada", "temporada_id", ("temporada_id", "etiqueta")),
    *_table("equipo", "equipo_id", ("equipo_id", "nombre_canonico")),
    *_table("arbitro", "arbitro_id", ("arbitro_id", "nombre_canonico")),
    *_table("jugador", "jugador_id", ("jugador_id", "nombre_canonico")),
    *_table("partido", "partido_id", ("partido_id",), _FIXTURE_KEY),
    Unique("partido", ",".join(_FIXTURE_KEY)),
    Relationship("partido", "temporada_id", "temporada", "temporada_id"),
    Relationship("partido", "equipo_local_id", "equipo", "equipo_id"),
    Relationship("partido", "equipo_visitante_id", "equipo", "equipo_id"),
    *_event_table_rules("tarjeta", "tipo", "minuto"),
    AcceptedValues("tarjeta", "tipo", _distinct_labels(codes.CARD_TYPES)),
    *_event_table_rules(
        "penalti", "equipo_a_favor_id", "equipo_en_contra_id", "minuto"
    ),
    *_event_table_rules("evento_var", "tipo_decision_revisada", "resultado"),
    AcceptedValues(
        "evento_var", "tipo_decision_revisada", _distinct_labels(codes.REVIEW_TYPES)
    ),
    AcceptedValues("evento_var", "resultado", _distinct_labels(codes.REVIEW_RESULTS)),
    *_table(
        "faltas_equipo_partido",
        "partido_id",
        required=("partido_id", "equipo_id", "n_faltas"),
    ),
    Unique("faltas_equipo_partido", "partido_id,equipo_id"),
    *_table("anadido_partido", "partido_id", ("partido_id",)),
)

# Rules for input data. The fact tables drop or null out unknown teams and codes, so only these rules expose them.
INPUT_RULES: tuple[Rule, ...] = (
    Relationship("stg_evento", "equipo_feed_id", "equipo", "equipo_feed_id"),
    Relationship("match_reports", "home_code", "team_aliases", "federation_code"),
    Relationship("match_reports", "away_code", "team_aliases", "federation_code"),
    AcceptedValues("stg_evento", "kind_id", codes.KNOWN_EVENT_KINDS),
    AcceptedValues("stg_evento", "kind_collection", codes.KNOWN_COLLECTIONS),
    AcceptedValues("stg_evento", "decision", tuple(codes.REVIEW_RESULTS)),
    AcceptedValues("stg_comentario", "kind_id", codes.KNOWN_COMMENT_KINDS),
)

ALL_RULES = WAREHOUSE_RULES + INPUT_RULES
