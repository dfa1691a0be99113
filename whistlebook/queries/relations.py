"""Queries for the staging, dimension and fact tables, computed directly from the raw table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from whistlebook.codes import DEFAULT_SOURCE
from whistlebook.operators.warehouse import dimensions, facts, sections, staging
from whistlebook.operators.warehouse.facts import EVENT_DETAIL_COLUMNS
from whistlebook.operators.warehouse.sheets import (
    parse_matches,
    build_matches_and_teams,
)
from whistlebook.queries.common import load_payloads


def scan_raw(
    spark: SparkSession, data_dir: str, source: str = DEFAULT_SOURCE
) -> DataFrame:
    """Read the warehouse input: raw rows from `source` that have a payload."""
    return load_payloads(spark, data_dir, source)


def stage_matches(
    spark: SparkSession, data_dir: str, source: str = DEFAULT_SOURCE
) -> DataFrame:
    """Parse each stored match into a typed row with its teams and referees."""
    return staging.stage_matches(load_payloads(spark, data_dir, source))


def stage_events(
    spark: SparkSession, data_dir: str, source: str = DEFAULT_SOURCE
) -> DataFrame:
    """Parse the events of all matches into typed rows."""
    return staging.stage_events(load_payloads(spark, data_dir, source))


def stage_comments(
    spark: SparkSession, data_dir: str, source: str = DEFAULT_SOURCE
) -> DataFrame:
    """Extract the commentary from all matches."""
    return staging.stage_comments(load_payloads(spark, data_dir, source))


def pivot_officials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main referee and VAR referee for each match."""
    return staging.pivot_officials(load_payloads(spark, data_dir))


def dim_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the season dimension, with labels, start and end dates, and round counts."""
    return dimensions.dim_season(parse_matches(load_payloads(spark, data_dir)))


def dim_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the team dimension from all home and away teams, with their names."""
    return dimensions.dim_team(parse_matches(load_payloads(spark, data_dir)))


def dim_referee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the referee dimension from main and VAR referees, deduplicated by exact name."""
    return dimensions.dim_referee(
        staging.pivot_officials(load_payloads(spark, data_dir))
    )


def dim_player(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the player dimension from players named in events, deduplicated by exact name."""
    return dimensions.dim_player(
        parse_matches(load_payloads(spark, data_dir), sections.build_players_group())
    )


def dim_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the match dimension, with each match's season, teams and main referee."""
    return dimensions.dim_match(parse_matches(load_payloads(spark, data_dir)))


def fact_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per yellow, second yellow or straight red card."""
    return facts.fact_cards(
        *build_matches_and_teams(
            load_payloads(spark, data_dir),
            sections.build_cards_group(*EVENT_DETAIL_COLUMNS),
        )
    )


def fact_penalties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per penalty, with the awarded and conceding teams."""
    return facts.fact_penalties(
        *build_matches_and_teams(
            load_payloads(spark, data_dir),
            sections.build_penalties_group(*EVENT_DETAIL_COLUMNS),
        )
    )


def fact_var_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per VAR review, with its type, outcome and both referees."""
    return facts.fact_var_reviews(
        parse_matches(
            load_payloads(spark, data_dir),
            sections.build_reviews_group(*EVENT_DETAIL_COLUMNS),
        )
    )


def attribute_fouls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each foul comment to the team it mentions."""
    return facts.attribute_fouls(
        *build_matches_and_teams(load_payloads(spark, data_dir), sections.fouls())
    )


def fact_fouls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fouls per match and team from the commentary."""
    return facts.fact_fouls(
        *build_matches_and_teams(load_payloads(spark, data_dir), sections.fouls())
    )


def fact_added_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the added time announced for each half of each match."""
    return facts.fact_added_time(
        parse_matches(load_payloads(spark, data_dir), sections.added_time())
    )
