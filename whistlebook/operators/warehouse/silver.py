"""Builders for the ten silver tables, derived from parsed matches and the team dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame

from whistlebook.operators.warehouse import dimensions, facts, sections
from whistlebook.operators.warehouse.facts import EVENT_DETAIL_COLUMNS
from whistlebook.operators.warehouse.sections import ColumnGroup
from whistlebook.operators.warehouse.sheets import parse_matches
from whistlebook.operators.warehouse.staging import scan_raw

# The team dimension is built first because the fact tables depend on it.
TEAMS = "equipo"

# Builders for dimension tables shared across matches. Each table is keyed by `<name>_id`.
SHARED_TABLE_BUILDERS = {
    "temporada": dimensions.dim_season,
    TEAMS: dimensions.dim_team,
    "arbitro": dimensions.dim_referee,
    "jugador": dimensions.dim_player,
}

# Builders for tables whose rows each belong to one match. Each takes matches, teams and optional extra columns.
MATCH_TABLE_BUILDERS = {
    "partido": lambda matches, _, *extra_columns: dimensions.dim_match(
        matches, *extra_columns
    ),
    "tarjeta": facts.fact_cards,
    "penalti": facts.fact_penalties,
    "evento_var": lambda matches, _, *extra_columns: facts.fact_var_reviews(
        matches, *extra_columns
    ),
    "faltas_equipo_partido": facts.fact_fouls,
    "anadido_partido": lambda matches, _, *extra_columns: facts.fact_added_time(
        matches, *extra_columns
    ),
}


def get_silver_column_groups() -> list[ColumnGroup]:
    """Return the column groups required to build all silver tables."""
    return [
        sections.build_cards_group(*EVENT_DETAIL_COLUMNS),
        sections.build_penalties_group(*EVENT_DETAIL_COLUMNS),
        sections.build_reviews_group(*EVENT_DETAIL_COLUMNS),
        sections.fouls(),
        sections.added_time(),
        sections.build_players_group(),
    ]


def parse_matches_for_silver(raw: DataFrame, source: str) -> DataFrame:
    """Parse one source's raw rows into matches with all column groups from `get_silver_column_groups`."""
    return parse_matches(scan_raw(raw, source), *get_silver_column_groups())


def build_silver_tables(matches: DataFrame, teams: DataFrame) -> dict[str, DataFrame]:
    """Build all silver tables, keyed by name, from the full set of parsed matches and their team dimension."""
    shared_tables = {
        name: teams if name == TEAMS else builder(matches)
        for name, builder in SHARED_TABLE_BUILDERS.items()
    }
    return shared_tables | {
        name: builder(matches, teams) for name, builder in MATCH_TABLE_BUILDERS.items()
    }
