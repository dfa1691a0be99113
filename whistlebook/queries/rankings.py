"""Queries for the referee ranking, its metrics, other marts and reports, computed directly from the raw table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from whistlebook.operators.generic.skew import broadcast_if_small
from whistlebook.operators.warehouse import marts, reports
from whistlebook.operators.warehouse.facts import summarize_sheets
from whistlebook.operators.warehouse.ledger import (
    ADDED_TIME,
    ALL_TABLES,
    CARDS,
    FOULS,
    MATCHES,
    PENALTIES,
    REVIEWS,
    build_unified_facts,
    build_unified_facts_from_matches,
    get_required_column_groups,
    filter_by_round_range,
)
from whistlebook.operators.warehouse.sheets import (
    parse_matches,
    build_matches_and_teams,
)
from whistlebook.queries.common import load_payloads
from whistlebook.sources.scratch import materialize, new_scratch_path
from whistlebook.sources.tables import TableStore

_TEAM_FACT_TABLES = (CARDS, PENALTIES, FOULS)
_PROFILE_TABLES = (MATCHES, *_TEAM_FACT_TABLES, REVIEWS)


def referee_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute match counts, totals, per-match rates and league medians for each referee and season."""
    return marts.referee_ranking(_load_unified_facts(spark, data_dir))


def ranking_by_round_range(
    spark: SparkSession, data_dir: str, first: int = 1, last: int = 5
) -> DataFrame:
    """Compute the ranking over a range of rounds (default: the first five of each season)."""
    return marts.referee_ranking(
        filter_by_round_range(_load_unified_facts(spark, data_dir), first, last)
    )


def team_breakdown_by_round_range(
    spark: SparkSession, data_dir: str, first: int = 1, last: int = 5
) -> DataFrame:
    """Compute each referee's counts by team over a range of rounds (default: the first five of each season)."""
    return marts.referee_team_breakdown(
        filter_by_round_range(
            _load_unified_facts(spark, data_dir, _TEAM_FACT_TABLES), first, last
        )
    )


def var_breakdown_by_round_range(
    spark: SparkSession, data_dir: str, first: int = 1, last: int = 5
) -> DataFrame:
    """Count each referee's VAR reviews over a range of rounds (default: the first five of each season)."""
    return marts.referee_var_breakdown(
        filter_by_round_range(
            _load_unified_facts(spark, data_dir, [REVIEWS]), first, last
        )
    )


def referee_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches per referee and season."""
    return _compute_totals(spark, data_dir, [], "partidos_dirigidos")


def referee_card_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cards of each type per referee and season."""
    return _compute_totals(
        spark,
        data_dir,
        [CARDS],
        "total_amarillas",
        "total_segundas_amarillas",
        "total_rojas_directas",
    )


def referee_penalty_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count penalties awarded per referee and season."""
    return _compute_totals(spark, data_dir, [PENALTIES], "total_penaltis")


def referee_foul_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fouls called per referee and season."""
    return _compute_totals(spark, data_dir, [FOULS], "total_faltas")


def referee_added_time_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average added time per match for each referee and season."""
    return _compute_totals(spark, data_dir, [ADDED_TIME], marts.MEAN_ADDED_TIME_EXPR)


def referee_var_overturns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count decisions overturned on VAR review per main referee and season."""
    return _compute_totals(spark, data_dir, [REVIEWS], "decisiones_var_con_impacto")


def league_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median yellow card and foul rates for each season."""
    return marts.compute_league_medians(
        marts.compute_referee_totals(
            _load_unified_facts(spark, data_dir, [MATCHES, CARDS, FOULS])
        )
    )


def match_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize all facts in one row per match."""
    return summarize_sheets(
        *build_matches_and_teams(
            load_payloads(spark, data_dir), *get_required_column_groups()
        )
    )


def referee_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a timeline of cards, penalties and VAR reviews for each main referee."""
    return marts.referee_events(
        _load_unified_facts(spark, data_dir, [CARDS, PENALTIES, REVIEWS])
    )


def referee_team_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cards, penalties and fouls per referee, season and team."""
    return marts.referee_team_breakdown(
        _load_unified_facts(spark, data_dir, _TEAM_FACT_TABLES)
    )


def referee_var_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count overturned and upheld decisions per referee, season and review type."""
    return marts.referee_var_breakdown(_load_unified_facts(spark, data_dir, [REVIEWS]))


def leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank referees within each season on every metric, by rate and by total."""
    return reports.build_leaderboard(referee_ranking(spark, data_dir))


def referee_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ranked referees, ordered by name."""
    return reports.build_referee_directory(
        marts.compute_referee_totals(_load_unified_facts(spark, data_dir, [MATCHES]))
    )


def rate_versus_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each referee's yellow card and foul rates to the league medians."""
    return reports.compare_rates_to_median(
        marts.referee_ranking(
            _load_unified_facts(spark, data_dir, [MATCHES, CARDS, FOULS])
        )
    )


def referee_profile_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all referee profile pages to a table optimized for lookups by name, and return it."""
    matches, teams = build_matches_and_teams(
        load_payloads(spark, data_dir), *get_required_column_groups(_PROFILE_TABLES)
    )
    pages = reports.build_profile_pages(
        build_unified_facts_from_matches(matches, teams, _PROFILE_TABLES), teams
    )
    return TableStore(spark, new_scratch_path(spark, "profiles")).replace(
        "pages", pages
    )


def referee_profile_by_round_range(
    spark: SparkSession,
    data_dir: str,
    first: int = 1,
    last: int = 5,
    name: str | None = None,
    season: str | None = None,
) -> DataFrame:
    """Build profile pages for one or all referees over a range of rounds (default: the first five)."""
    if name is None:
        matches, teams = build_matches_and_teams(
            load_payloads(spark, data_dir), *get_required_column_groups(_PROFILE_TABLES)
        )
        unified_facts = reports.filter_by_referee(
            build_unified_facts_from_matches(matches, teams, _PROFILE_TABLES),
            None,
            season,
        )
    else:
        unified_facts, teams = _load_referee_facts(
            spark, data_dir, name, season, _PROFILE_TABLES
        )
    return reports.build_profile_pages(
        filter_by_round_range(unified_facts, first, last), teams
    )


def referee_profile_lookup(
    spark: SparkSession,
    data_dir: str,
    name: str | None = None,
    season: str | None = None,
) -> DataFrame:
    """Return the profile pages for one referee (default: the one with the most matches)."""
    return reports.build_profile_pages(
        *_load_referee_facts(spark, data_dir, name, season, _PROFILE_TABLES)
    )


def referee_profile(
    spark: SparkSession,
    data_dir: str,
    name: str | None = None,
    season: str | None = None,
) -> DataFrame:
    """Compute totals and rates for one referee (default: the one with the most matches)."""
    unified_facts, _ = _load_referee_facts(
        spark, data_dir, name, season, _PROFILE_TABLES
    )
    return reports.build_referee_profile(unified_facts)


def referee_team_profile(
    spark: SparkSession,
    data_dir: str,
    name: str | None = None,
    season: str | None = None,
) -> DataFrame:
    """Compute per-team counts, with team names, for one referee (default: the one with the most matches)."""
    return reports.build_referee_team_profile(
        *_load_referee_facts(spark, data_dir, name, season, _TEAM_FACT_TABLES)
    )


def referee_var_profile(
    spark: SparkSession,
    data_dir: str,
    name: str | None = None,
    season: str | None = None,
) -> DataFrame:
    """Count VAR reviews by type for one referee (default: the one with the most matches)."""
    unified_facts, _ = _load_referee_facts(spark, data_dir, name, season, [REVIEWS])
    return reports.build_referee_var_profile(unified_facts)


def _load_unified_facts(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = ALL_TABLES
) -> DataFrame:
    return build_unified_facts(load_payloads(spark, data_dir), tables)


def _compute_totals(
    spark: SparkSession, data_dir: str, facts: Sequence[str], *columns: str
) -> DataFrame:
    return marts.compute_referee_totals(
        _load_unified_facts(spark, data_dir, [MATCHES, *facts])
    ).selectExpr(*marts.RANKING_KEY, *columns)


def _load_referee_facts(
    spark: SparkSession,
    data_dir: str,
    name: str | None,
    season: str | None,
    tables: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Return one referee's unified facts and all teams. Only headers are parsed for the other matches."""
    payloads = load_payloads(spark, data_dir)
    headers, teams = build_matches_and_teams(payloads)
    matches = build_unified_facts_from_matches(headers, teams, [MATCHES])
    if name is None:
        name = reports.find_referee_with_most_matches(
            marts.compute_referee_totals(matches)
        )
    match_keys = reports.filter_by_referee(matches, name, season).selectExpr(
        "slug AS partido_natural_key"
    )
    referee_payloads = payloads.join(
        broadcast_if_small(match_keys, "keys"), "partido_natural_key", "semi"
    )
    return (
        build_unified_facts_from_matches(
            materialize(
                parse_matches(referee_payloads, *get_required_column_groups(tables)),
                "sheets",
            ),
            teams,
            tables,
        ),
        teams,
    )
