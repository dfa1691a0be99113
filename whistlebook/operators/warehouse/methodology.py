"""Data coverage of the ranking: which matches and incidents are included, which are excluded, and why."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from whistlebook.codes import CANCELLED, SECOND_YELLOW, STRAIGHT_RED, YELLOW
from whistlebook.functions.nested import count_where, inline_structs, struct_of
from whistlebook.functions.values import season_label
from whistlebook.operators.warehouse import facts
from whistlebook.operators.warehouse.sections import count_cards

COVERAGE_KEY = ["temporada_id", "temporada_etiqueta", "metric"]

_NO_REFEREE = "no_referee"
_NO_SEASON = "no_season"


def compute_coverage_counts(matches: DataFrame, teams: DataFrame) -> DataFrame:
    """Split the feed count `n_feed` into four categories per metric and season, including the null season.

    Each incident is counted in the first applicable category: `n_no_referee`, `n_no_season`, `n_no_team` or
    `n_ranked`. All counts are additive across matches, so stored counts can be updated incrementally with deltas.
    """

    def build_metric_struct(metric: str, n_feed: Column, n_with_team: Column) -> Column:
        return struct_of(
            metric=F.lit(metric),
            n_feed=n_feed.cast("bigint"),
            n_with_team=n_with_team.cast("bigint"),
        )

    team_independent_counts = {
        "partidos": F.lit(1),
        "amarillas": count_cards(YELLOW),
        "segundas_amarillas": count_cards(SECOND_YELLOW),
        "rojas_directas": count_cards(STRAIGHT_RED),
        "var_con_impacto": count_where(
            "reviews", lambda review: review.decision == CANCELLED
        ),
    }
    metric_structs = [
        *(
            build_metric_struct(metric, count, count)
            for metric, count in team_independent_counts.items()
        ),
        build_metric_struct(
            "faltas", F.col("n_foul_comments"), F.zeroifnull(facts.match_fouls())
        ),
        build_metric_struct("penaltis", F.size("penalties"), F.lit(0)),
    ]
    context_columns = [
        "temporada_id",
        season_label(F.col("temporada_opta_id")).alias("temporada_etiqueta"),
        _exclusion_reason(),
    ]
    attributed_matches = facts.with_foul_teams(
        matches.withColumn("n_foul_comments", F.size(F.flatten("fouls.places"))), teams
    )
    attributed_penalties = facts.penalty_rows(matches, teams).select(
        *context_columns,
        inline_structs([build_metric_struct("penaltis", F.lit(0), F.lit(1))]),
    )

    def sum_for_reason(count: Column, reason: str | None) -> Column:
        return F.sum(F.when(F.col("reason").eqNullSafe(reason), count).otherwise(0))

    n_feed = F.col("n_feed")
    n_with_team = F.col("n_with_team")
    return (
        attributed_matches.select(*context_columns, inline_structs(metric_structs))
        .union(attributed_penalties)
        .groupBy(*COVERAGE_KEY)
        .agg(
            F.sum(n_feed).alias("n_feed"),
            sum_for_reason(n_feed, _NO_REFEREE).alias("n_no_referee"),
            sum_for_reason(n_feed, _NO_SEASON).alias("n_no_season"),
            sum_for_reason(n_feed - n_with_team, None).alias("n_no_team"),
            sum_for_reason(n_with_team, None).alias("n_ranked"),
        )
    )


def compute_coverage_rates(counts: DataFrame) -> DataFrame:
    """Drop seasons with no matches and add the share of each feed count that has no main referee."""
    has_matches = F.max(F.col("n_feed") > 0).over(Window.partitionBy("temporada_id"))
    filtered_counts = (
        counts.withColumn("has_matches", has_matches)
        .filter("has_matches")
        .drop("has_matches")
    )
    return filtered_counts.withColumn(
        "share_no_referee", F.try_divide("n_no_referee", "n_feed")
    )


def find_unranked_matches(matches: DataFrame) -> DataFrame:
    """Return the matches excluded from the ranking, with the `reason`. Missing referees are not imputed."""
    matches_with_reason = matches.select(
        "partido_id",
        "slug",
        "temporada_id",
        "jornada",
        "fecha",
        "status",
        _exclusion_reason(),
    )
    return matches_with_reason.dropna(subset="reason")


def _exclusion_reason() -> Column:
    no_referee = F.when(F.isnull("arbitro_principal_id"), _NO_REFEREE)
    return no_referee.when(F.isnull("temporada_id"), _NO_SEASON).alias("reason")
