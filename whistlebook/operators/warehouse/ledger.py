"""The unified fact table: one row per match and per fact, denormalized with the match's referee and season.

Every mart is a single aggregation of this table, which avoids fact-to-fact joins and fan-out, and shuffles only
partial aggregates. The table is built either from payloads or, for the catalog views, from the silver table files.
In both cases the facts already include their match context columns.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from whistlebook.functions.values import season_label
from whistlebook.operators.warehouse import facts, sections
from whistlebook.operators.warehouse.sections import ColumnGroup
from whistlebook.operators.warehouse.sheets import (
    parse_matches,
    build_matches_and_teams,
)

MATCHES = "partido"
CARDS = "tarjeta"
PENALTIES = "penalti"
REVIEWS = "evento_var"
FOULS = "faltas_equipo_partido"
ADDED_TIME = "anadido_partido"

# Match context included in every row. Silver tables store it with their own columns and are partitioned by season.
_CONTEXT_COLUMNS = (
    "slug",
    "jornada",
    "fecha",
    "arbitro_id",
    "nombre_canonico",
    "temporada_etiqueta",
    "temporada_id",
)
STORED_CONTEXT_COLUMNS = tuple(f"_{name}" for name in _CONTEXT_COLUMNS)
STORED_SEASON_COLUMN = "_temporada_id"

# Fact-specific columns and their types. The remaining column, `hecho`, identifies each row's silver table.
_FACT_COLUMNS = {
    "tipo": "string",
    "minuto": "int",
    "equipo_id": "string",
    "equipo_a_favor_id": "string",
    "equipo_en_contra_id": "string",
    "tipo_decision_revisada": "string",
    "resultado": "string",
    "n_faltas": "bigint",
    "minutos_primera": "int",
    "minutos_segunda": "int",
}


class _FactSpec(NamedTuple):
    """The fact columns that a silver table populates, and how to build its rows from parsed matches."""

    fills: Sequence[str]
    section: Callable[[], ColumnGroup]
    rows: Callable[..., DataFrame]
    needs_teams: bool = False


_FACT_SPECS = {
    MATCHES: _FactSpec([], sections.carried, lambda matches: matches),
    CARDS: _FactSpec(
        ["tipo", "minuto", "equipo_id"],
        lambda: sections.build_cards_group("minuto"),
        facts.card_rows,
        needs_teams=True,
    ),
    PENALTIES: _FactSpec(
        ["minuto", "equipo_a_favor_id", "equipo_en_contra_id"],
        lambda: sections.build_penalties_group("minuto"),
        facts.penalty_rows,
        needs_teams=True,
    ),
    REVIEWS: _FactSpec(
        ["minuto", "tipo_decision_revisada", "resultado"],
        lambda: sections.build_reviews_group("minuto"),
        facts.review_rows,
    ),
    FOULS: _FactSpec(
        ["equipo_id", "n_faltas"],
        sections.fouls,
        facts.team_foul_rows,
        needs_teams=True,
    ),
    ADDED_TIME: _FactSpec(
        ["minutos_primera", "minutos_segunda"],
        sections.added_time,
        facts.added_time_rows,
    ),
}
ALL_TABLES = tuple(_FACT_SPECS)


def build_unified_facts(
    payloads: DataFrame, tables: Sequence[str] = ALL_TABLES
) -> DataFrame:
    """Build unified facts for the given silver `tables` from raw payloads, parsing only the required fields, once."""
    if len(tables) == 1 and not _FACT_SPECS[tables[0]].needs_teams:
        return build_unified_facts_from_matches(
            parse_matches(payloads, *get_required_column_groups(tables)), None, tables
        )
    return build_unified_facts_from_matches(
        *build_matches_and_teams(payloads, *get_required_column_groups(tables)), tables
    )


def get_required_column_groups(tables: Sequence[str] = ALL_TABLES) -> list[ColumnGroup]:
    """Return the column groups that `build_unified_facts_from_matches` requires for `tables`."""
    return [_FACT_SPECS[table].section() for table in tables]


def build_unified_facts_from_matches(
    matches: DataFrame, teams: DataFrame | None, tables: Sequence[str] = ALL_TABLES
) -> DataFrame:
    """Build unified facts from parsed matches. `nombre_canonico` holds the main referee's name."""

    def build_fact_rows(table: str) -> DataFrame:
        spec = _FACT_SPECS[table]
        fact_rows = (
            spec.rows(matches, teams) if spec.needs_teams else spec.rows(matches)
        )
        return fact_rows.selectExpr(
            "partido_id", *_CONTEXT_COLUMNS, *_build_fact_select_exprs(table)
        )

    matches = matches.withColumns(_derive_context_columns())
    return reduce(DataFrame.union, map(build_fact_rows, tables))


def build_stored_context_columns() -> list[Column]:
    """Return the expressions that derive `STORED_CONTEXT_COLUMNS` from a parsed match."""
    derived_columns = _derive_context_columns()
    return [
        derived_columns.get(name, F.col(name)).alias(stored_name)
        for name, stored_name in zip(_CONTEXT_COLUMNS, STORED_CONTEXT_COLUMNS)
    ]


def build_unified_facts_query(table_queries: Mapping[str, str]) -> str:
    """Build the unified facts SQL from one query per silver table. Each must include `STORED_CONTEXT_COLUMNS`."""
    return " UNION ALL ".join(
        f"SELECT {', '.join(_build_stored_select_exprs(table))} FROM ({table_queries[table]})"
        for table in _FACT_SPECS
    )


def union_stored_facts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the silver `tables` into unified facts without recomputation. Each must include `STORED_CONTEXT_COLUMNS`."""
    return reduce(
        DataFrame.union,
        (
            tables[table].selectExpr(*_build_stored_select_exprs(table))
            for table in _FACT_SPECS
        ),
    )


def filter_by_round_range(
    unified_facts: DataFrame, first_round: int, last_round: int
) -> DataFrame:
    """Filter unified facts to an inclusive range of rounds. Marts built from the result inherit the filter."""
    return unified_facts.filter(F.col("jornada").between(first_round, last_round))


def _derive_context_columns() -> dict[str, Column]:
    return {
        "arbitro_id": F.col("arbitro_principal_id"),
        "nombre_canonico": F.col("arbitro_principal_nombre"),
        "temporada_etiqueta": season_label(F.col("temporada_opta_id")),
    }


def _build_stored_select_exprs(table: str) -> list[str]:
    context_exprs = (
        f"{stored_name} AS {name}"
        for name, stored_name in zip(_CONTEXT_COLUMNS, STORED_CONTEXT_COLUMNS)
    )
    return ["partido_id", *context_exprs, *_build_fact_select_exprs(table)]


def _build_fact_select_exprs(table: str) -> list[str]:
    populated_columns = _FACT_SPECS[table].fills
    fact_exprs = (
        name if name in populated_columns else f"CAST(NULL AS {data_type}) AS {name}"
        for name, data_type in _FACT_COLUMNS.items()
    )
    return [f"'{table}' AS hecho", *fact_exprs]
