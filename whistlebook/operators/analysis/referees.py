"""Referee analytics beyond the ranking. These are descriptive statistics and do not assess error or bias."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from whistlebook import codes
from whistlebook.codes import (
    OPPOSITE_SIDE,
    SECOND_YELLOW,
    SENDING_OFF_TYPES,
    SIDES,
    YELLOW,
)
from whistlebook.functions.nested import count_where, inline_structs, struct_of
from whistlebook.functions.sql import rounded_rate
from whistlebook.functions.values import season_label
from whistlebook.operators.analysis.incidents import sheets_with_reviewed_cards
from whistlebook.operators.generic.sequences import (
    with_lookback_columns,
    with_row_number,
    running_totals,
)
from whistlebook.operators.generic.skew import lookup_join
from whistlebook.operators.pages.match_document import event_fields
from whistlebook.operators.warehouse import facts, reports, sections
from whistlebook.operators.warehouse.marts import RANKING_KEY, RANKING_LABELS
from whistlebook.operators.warehouse.sections import ColumnGroup, count_cards
from whistlebook.operators.warehouse.sheets import (
    unpivot_sides,
    parse_matches,
    build_matches_and_teams,
)
from whistlebook.sources.scratch import materialize

# Two-sided z-score for a 95% confidence level.
_Z_SCORE_95 = 1.96

_RECENT_MATCHES = 5
_PENALTY_COUNTS = {
    "penaltis_a_favor": "equipo_a_favor_id",
    "penaltis_en_contra": "equipo_en_contra_id",
}


def ranked_matches(matches: DataFrame) -> DataFrame:
    """Return the matches that count toward the ranking: those with a season and a main referee (`arbitro_id`)."""
    return matches.withColumnRenamed("arbitro_principal_id", "arbitro_id").dropna(
        subset=RANKING_KEY
    )


def finished_matches(matches: DataFrame) -> DataFrame:
    """Return finished matches that have a main referee, renamed to `arbitro_id`."""
    refereed = matches.withColumnRenamed("arbitro_principal_id", "arbitro_id").dropna(
        subset="arbitro_id"
    )
    return refereed.filter(F.col("status") == codes.PLAYED_STATUS)


def finished_matches_with_distinct_teams(matches: DataFrame) -> DataFrame:
    """Return the `finished_matches` whose home and away teams differ."""
    return finished_matches(matches).filter(
        F.col("equipo_local_feed_id") != F.col("equipo_visitante_feed_id")
    )


def yellows_by_referee_and_team(
    payloads: DataFrame, *extra_group_cols: str
) -> DataFrame:
    """Count matches (`n_appearances`) and yellow cards (`observed`) per referee and team."""
    matches = finished_matches_with_distinct_teams(
        parse_matches(payloads, sections.build_cards_group())
    )
    return (
        unpivot_sides(matches, lambda side: {"yellows": count_cards(YELLOW, side=side)})
        .groupBy("arbitro_id", "equipo_id", *extra_group_cols)
        .agg(F.count("*").alias("n_appearances"), F.sum("yellows").alias("observed"))
    )


def referee_discipline(payloads: DataFrame) -> DataFrame:
    """Aggregate bookings and sendings-off per referee and season.

    A second yellow counts as both. Sendings-off of named players are deduplicated within each match.
    """
    sent_off = F.filter(
        "cards", lambda card: sections.is_card(card, *SENDING_OFF_TYPES)
    ).jugador_nombre
    sendings_off = F.size(F.array_distinct(F.array_compact(sent_off))) + count_where(
        sent_off, F.isnull
    )
    return (
        ranked_matches(
            parse_matches(payloads, sections.build_cards_group("jugador_nombre"))
        )
        .withColumns(
            {
                "bookings": count_cards(YELLOW, SECOND_YELLOW),
                "sendings_off": sendings_off,
            }
        )
        .groupBy(*RANKING_KEY)
        .agg(
            F.count("*").alias("partidos_dirigidos"),
            F.sum("bookings").alias("amonestaciones"),
            F.sum("sendings_off").alias("expulsiones"),
            F.count_if(F.col("sendings_off") > 0).alias("partidos_con_expulsion"),
        )
        .withColumn(
            "tasa_amonestaciones",
            F.expr(rounded_rate("amonestaciones", "partidos_dirigidos")),
        )
        .withColumn(
            "tasa_expulsiones",
            F.expr(rounded_rate("expulsiones", "partidos_dirigidos")),
        )
    )


def referee_effective_cards(payloads: DataFrame) -> DataFrame:
    """Count shown, reviewed, revoked and effective cards per referee, season and card type."""

    def cards_of_type(card_type: str) -> Column:
        return struct_of(
            tipo=F.lit(card_type),
            shown=F.filter("cards", lambda card: sections.is_card(card, card_type)),
        )

    return (
        ranked_matches(sheets_with_reviewed_cards(payloads))
        .select(
            *RANKING_KEY,
            "arbitro_principal_nombre",
            inline_structs(map(cards_of_type, codes.CARD_TYPES.values())),
        )
        .groupBy(
            *RANKING_KEY,
            F.col("arbitro_principal_nombre").alias("nombre_canonico"),
            "tipo",
        )
        .agg(
            F.count("*").alias("partidos_dirigidos"),
            F.sum(F.size("shown")).alias("n_shown"),
            F.sum(count_where("shown", lambda card: card.n_reviews > 0)).alias(
                "n_reviewed"
            ),
            F.sum(count_where("shown", lambda card: card.is_effective)).alias(
                "n_effective"
            ),
        )
        .selectExpr(
            *RANKING_KEY,
            *("nombre_canonico", "partidos_dirigidos", "tipo", "n_shown", "n_reviewed"),
            "n_shown - n_effective AS n_revoked",
            "n_effective",
            f"{rounded_rate('n_effective', 'partidos_dirigidos')} AS tasa_efectiva",
        )
    )


def video_referee_ranking(payloads: DataFrame) -> DataFrame:
    """Rank each season's video referees by overturned decisions per match."""
    totals = _video_totals(_video_referee_sheets(payloads)).drop("temporada_etiqueta")
    return with_row_number(
        totals,
        ["temporada_id"],
        [F.desc("tasa_modifica"), "nombre_canonico"],
        "posicion",
    )


def video_referee_breakdown(payloads: DataFrame) -> DataFrame:
    """Count total, overturned and upheld reviews per video referee, season and review type."""
    return _reviews_by_type(_video_referee_sheets(payloads))


def video_referee_profile(
    payloads: DataFrame, name: str | None = None, season: str | None = None
) -> DataFrame:
    """Build video referee profile pages with totals and reviews by type, optionally filtered by exact name."""
    matches = materialize(
        reports.filter_by_referee(_video_referee_sheets(payloads), name, season),
        "sheets",
    )
    return reports.build_video_profile_pages(
        materialize(_video_totals(matches), "totals"), _reviews_by_type(matches)
    )


def referee_added_time_by_half(payloads: DataFrame) -> DataFrame:
    """Compute mean added time for each half per referee and season, with the sample size of each mean.

    The ranking's mean treats a missing half as 0. Missing halves are excluded here, so gaps in the commentary do not
    bias the mean downward.
    """
    halves = sections.build_added_time_columns()
    return (
        ranked_matches(parse_matches(payloads, sections.added_time()))
        .withColumns(halves)
        .groupBy(*RANKING_KEY)
        .agg(
            F.count("*").alias("partidos_dirigidos"),
            *(F.count(half).alias(f"partidos_con_{half}") for half in halves),
            *(F.avg(half).alias(f"promedio_{half}") for half in halves),
        )
    )


def referee_team_record(payloads: DataFrame) -> DataFrame:
    """Return raw counts of results, cards and penalties per referee and team, across all seasons."""
    goals = {f"goals_{side}": _count_goals(side) for side in SIDES}
    score_group = ColumnGroup(
        event_fields("kind_id", "kind_collection", "equipo_feed_id"), goals
    )
    matches, teams = build_matches_and_teams(
        payloads,
        sections.build_cards_group(),
        sections.build_penalties_group(),
        score_group,
    )

    def side_metrics(side: str) -> dict[str, Column]:
        return {
            "margin": F.col(f"goals_{side}") - F.col(f"goals_{OPPOSITE_SIDE[side]}"),
            "tarjetas": count_cards(side=side),
        }

    margin = F.col("margin")
    return (
        unpivot_sides(finished_matches_with_distinct_teams(matches), side_metrics)
        .unionByName(
            _penalties_by_side(finished_matches_with_distinct_teams(matches), teams),
            allowMissingColumns=True,
        )
        .groupBy("arbitro_id", "equipo_id")
        .agg(
            F.count(margin).alias("partidos"),
            F.count_if(margin > 0).alias("victorias"),
            F.count_if(margin == 0).alias("empates"),
            F.count_if(margin < 0).alias("derrotas"),
            F.sum("tarjetas").alias("tarjetas"),
            *(F.count_if(name).alias(name) for name in _PENALTY_COUNTS),
        )
    )


def team_home_away_totals(payloads: DataFrame) -> DataFrame:
    """Aggregate cards, penalties and fouls per team, season and side (home or away), across all referees."""
    matches, teams = build_matches_and_teams(
        payloads,
        sections.build_cards_group(),
        sections.build_penalties_group(),
        sections.fouls(),
    )

    def side_metrics(side: str) -> dict[str, Column]:
        return {
            "tarjetas": count_cards(side=side),
            "faltas": facts.team_fouls(F.col(f"equipo_{side}_id")),
        }

    return (
        unpivot_sides(facts.with_foul_teams(matches, teams), side_metrics)
        .unionByName(_penalties_by_side(matches, teams), allowMissingColumns=True)
        .dropna(subset=["equipo_id", "temporada_id"])
        .groupBy("equipo_id", "temporada_id", "lado")
        .agg(
            F.count("tarjetas").alias("partidos"),
            F.count_distinct("arbitro_principal_id").alias("arbitros"),
            F.sum("tarjetas").alias("tarjetas"),
            *(F.count_if(name).alias(name) for name in _PENALTY_COUNTS),
            F.sum("faltas").alias("faltas"),
        )
    )


def referee_trend(payloads: DataFrame) -> DataFrame:
    """Number each referee's finished matches across seasons and add cumulative and five-match rolling averages."""
    matches, teams = build_matches_and_teams(
        payloads, sections.build_cards_group(), sections.fouls()
    )
    match_stats = facts.with_foul_teams(
        finished_matches(matches).dropna(subset="fecha"), teams
    ).select(
        "partido_id",
        "arbitro_id",
        "fecha",
        count_cards(YELLOW).alias("amarillas"),
        facts.match_fouls().alias("faltas"),
    )
    amounts = {"match_no": F.lit(1), "amarillas_so_far": F.col("amarillas")}
    numbered = running_totals(
        match_stats, ["arbitro_id"], ["fecha", "partido_id"], amounts
    )

    def rolling_averages(window: WindowSpec) -> dict[str, Column]:
        rolling_window = window.rowsBetween(1 - _RECENT_MATCHES, 0)
        return {
            f"last5_{name}": F.avg(name).over(rolling_window)
            for name in ("amarillas", "faltas")
        }

    return with_lookback_columns(
        numbered, ["arbitro_id"], "match_no", _RECENT_MATCHES - 1, rolling_averages
    ).select(
        "partido_id",
        "arbitro_id",
        "fecha",
        "match_no",
        "amarillas",
        "faltas",
        (F.col("amarillas_so_far") / F.col("match_no")).alias("running_amarillas"),
        "last5_amarillas",
        "last5_faltas",
    )


def referee_deviations(payloads: DataFrame) -> DataFrame:
    """Compare each referee's yellow cards per season with the same teams' baseline under all other referees.

    A referee is flagged when the observed count falls outside the 95% interval around the expected count.
    """
    pairs = materialize(
        yellows_by_referee_and_team(payloads, "temporada_id"), "pairs"
    ).dropna()
    team_totals = pairs.groupBy("equipo_id", "temporada_id").agg(
        F.sum("n_appearances").alias("team_appearances"),
        F.sum("observed").alias("team_observed"),
    )
    appearances = F.col("n_appearances")
    observed = F.col("observed")
    expected = F.nullifzero("expected")
    other_appearances = F.col("team_appearances") - appearances
    baseline = (F.col("team_observed") - observed) / other_appearances
    return (
        lookup_join(pairs, team_totals, ["equipo_id", "temporada_id"])
        .filter(other_appearances > 0)
        .groupBy(*RANKING_KEY)
        .agg(
            F.sum(appearances).alias("n_appearances"),
            F.sum(observed).alias("observed"),
            F.sum(appearances * baseline).alias("expected"),
        )
        .withColumn("ratio", observed / expected)
        .withColumn(
            "is_deviant", F.abs(observed - expected) > _Z_SCORE_95 * F.sqrt(expected)
        )
    )


def _video_referee_sheets(payloads: DataFrame) -> DataFrame:
    """Return matches that have a season and a video referee (`arbitro_id`, `nombre_canonico`), with their reviews."""
    renames = {"arbitro_var_id": "arbitro_id", "arbitro_var_nombre": "nombre_canonico"}
    matches = (
        parse_matches(payloads, sections.build_reviews_group())
        .withColumnsRenamed(renames)
        .dropna(subset=RANKING_KEY)
    )
    labelled = matches.withColumn(
        "temporada_etiqueta", season_label(F.col("temporada_opta_id"))
    )
    return labelled.select(*RANKING_KEY, *RANKING_LABELS, "reviews")


def _video_totals(matches: DataFrame) -> DataFrame:
    def count_reviews(decision: str) -> Column:
        return F.sum(count_where("reviews", lambda review: review.decision == decision))

    return (
        matches.groupBy(*RANKING_KEY, *RANKING_LABELS)
        .agg(
            F.count("*").alias("partidos"),
            F.sum(F.size("reviews")).alias("total_revisiones"),
            count_reviews(codes.CANCELLED).alias("total_modifica"),
            count_reviews(codes.CONFIRMED).alias("total_confirma"),
        )
        .withColumn("tasa_modifica", F.expr(rounded_rate("total_modifica", "partidos")))
    )


def _reviews_by_type(matches: DataFrame) -> DataFrame:
    return (
        facts.review_rows(matches)
        .groupBy(*RANKING_KEY, "nombre_canonico", "tipo_decision_revisada")
        .agg(
            F.count("*").alias("total_revisiones"),
            F.count_if(F.col("resultado") == codes.OVERTURNED).alias("total_modifica"),
            F.count_if(F.col("resultado") == codes.UPHELD).alias("total_confirma"),
        )
    )


def _count_goals(side: str) -> Column:
    """Count a side's goals in a match document, including the opponent's own goals."""

    def is_goal_for_side(event: Column) -> Column:
        scorer_team_id = F.when(
            event.kind_id.isin(*codes.SCORED_GOAL_KINDS),
            F.col(f"equipo_{side}_feed_id"),
        ).when(
            event.kind_id == codes.OWN_GOAL_KIND,
            F.col(f"equipo_{OPPOSITE_SIDE[side]}_feed_id"),
        )
        return (event.kind_collection == codes.GOAL_COLLECTION) & (
            event.equipo_feed_id == scorer_team_id
        )

    return count_where("events", is_goal_for_side)


def _penalties_by_side(matches: DataFrame, teams: DataFrame) -> DataFrame:
    """Return one row per penalty and side, flagging whether it was awarded for or against that side."""

    def penalty_flags(side: str) -> dict[str, Column]:
        return {
            name: F.col(team_col) == F.col(f"equipo_{side}_id")
            for name, team_col in _PENALTY_COUNTS.items()
        }

    return unpivot_sides(facts.penalty_rows(matches, teams), penalty_flags)
