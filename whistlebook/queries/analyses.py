"""Incident analyses, referee analyses and statistical models."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from whistlebook.models import (
    card_factors,
    comment_kinds,
    expected_cards,
    rate_intervals,
    referee_styles,
)
from whistlebook.operators.analysis import incidents, referees
from whistlebook.operators.warehouse.ledger import (
    CARDS,
    FOULS,
    MATCHES,
    PENALTIES,
    build_unified_facts,
)
from whistlebook.operators.warehouse.marts import compute_referee_totals
from whistlebook.queries.common import create_findings_store, load_payloads

logger = logging.getLogger(__name__)


def penalty_outcome_and_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each penalty with its outcome and whether it resulted from a video review."""
    return incidents.penalty_outcome_and_origin(load_payloads(spark, data_dir))


def effective_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card with its reviews and whether it remained in effect."""
    return incidents.effective_cards(load_payloads(spark, data_dir))


def atomic_fouls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each foul with its minute, team and offending player."""
    return incidents.atomic_fouls(load_payloads(spark, data_dir))


def card_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card with its recipient type: starter, substitute or staff."""
    return incidents.card_recipients(load_payloads(spark, data_dir))


def match_designations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the officials assigned to each match, in all roles."""
    return incidents.match_designations(load_payloads(spark, data_dir))


def player_season_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count line-up appearances and cards per player, team and season."""
    return incidents.player_season_records(load_payloads(spark, data_dir))


def referee_discipline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bookings and sendings-off per referee and season."""
    return referees.referee_discipline(load_payloads(spark, data_dir))


def referee_effective_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shown, reviewed, revoked and effective cards per referee, season and card type."""
    return referees.referee_effective_cards(load_payloads(spark, data_dir))


def video_referee_profile(
    spark: SparkSession,
    data_dir: str,
    name: str | None = None,
    season: str | None = None,
) -> DataFrame:
    """Return profile pages (matches, reviews and outcomes by type) for one video referee, or for all by default."""
    return referees.video_referee_profile(load_payloads(spark, data_dir), name, season)


def video_referee_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each season's video referees by overturned decisions per match."""
    return referees.video_referee_ranking(load_payloads(spark, data_dir))


def video_referee_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count overturned and upheld decisions per video referee, season and review type."""
    return referees.video_referee_breakdown(load_payloads(spark, data_dir))


def referee_added_time_by_half(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean added time in each half per referee and season."""
    return referees.referee_added_time_by_half(load_payloads(spark, data_dir))


def referee_team_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate matches, results, cards and penalties per referee and team."""
    return referees.referee_team_record(load_payloads(spark, data_dir))


def team_home_away_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate refereeing decisions per team and season, split by home and away."""
    return referees.team_home_away_totals(load_payloads(spark, data_dir))


def referee_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each referee's match-by-match trend in yellow cards and fouls."""
    return referees.referee_trend(load_payloads(spark, data_dir))


def referee_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find referees whose yellow card counts deviate markedly from other referees' for the same teams."""
    return referees.referee_deviations(load_payloads(spark, data_dir))


def referee_rate_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each referee's yellow card rate with a 90% bootstrap interval."""
    return rate_intervals.referee_rate_intervals(load_payloads(spark, data_dir))


def adjusted_card_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each referee's tendency to show yellow cards and each team's tendency to receive them."""
    return card_factors.adjusted_card_factors(load_payloads(spark, data_dir))


def classify_comment_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each comment's kind from its text, and record and log the test accuracy."""
    predictions = comment_kinds.classify_comment_kinds(load_payloads(spark, data_dir))
    _record_model_scores(
        spark,
        "classifier_accuracy",
        comment_kinds.classifier_accuracy(predictions),
        "accuracy < baseline_accuracy",
    )
    return predictions


def expected_cards_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the expected yellow cards for each finished match, and record and log the test error."""
    predictions = expected_cards.expected_cards_model(load_payloads(spark, data_dir))
    errors = expected_cards.prediction_error(predictions)
    _record_model_scores(
        spark, "prediction_error", errors, "squared_error > baseline_squared_error"
    )
    return predictions


def referee_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster referee seasons into four styles by yellow card, foul and penalty rates."""
    facts = build_unified_facts(
        load_payloads(spark, data_dir), [MATCHES, CARDS, PENALTIES, FOULS]
    )
    return referee_styles.referee_style_clusters(compute_referee_totals(facts))


def _record_model_scores(
    spark: SparkSession, name: str, scores: DataFrame, is_worse_than_baseline: str
) -> None:
    recorded_scores = create_findings_store(spark).record(
        name, scores, needs_attention=F.expr(is_worse_than_baseline)
    )
    logger.info("%s: %s", name, recorded_scores.first().asDict())
