"""Tests for estimators and models against exact solutions or held-out rows. All matches and comments are synthetic."""

import random

import numpy as np
import pytest

from tests.brute_force import exact_bootstrap_quantile
from tests.builders import (
    make_comment,
    make_document,
    make_event,
    surrogate_key_of,
    make_raw_row,
)
from tests.compare import collect_sorted_rows
from whistlebook.functions.bootstrap import bootstrap_mean_quantiles
from whistlebook.models import (
    card_factors,
    comment_kinds,
    expected_cards,
    rate_intervals,
    referee_styles,
)
from whistlebook.queries import analyses
from whistlebook.sources.constants import create_literal_df


def is_held_out(key):
    return surrogate_key_of(key)[0] in "0123"


def test_rate_intervals_match_exact_bootstrap_quantiles(make_payloads):
    rng = random.Random(1)
    yellows_by_referee = {
        "one match": [3],
        "no cards": [0, 0],
        "outlier": [0, 1, 0, 90],
        "busy": rng.choices(range(9), k=150),
    }
    rows = [
        make_raw_row(
            f"{name} {i}",
            make_document(
                referee=name, events=[make_event(10, 1)] * n_cards + [make_event(11, 1)]
            ),
        )
        for name, counts in yellows_by_referee.items()
        for i, n_cards in enumerate(counts)
    ]
    intervals_df = rate_intervals.referee_rate_intervals(
        make_payloads(*rows, make_raw_row("none", make_document(referee=None)))
    )
    assert collect_sorted_rows(
        intervals_df, "arbitro_id", "rate", "rate_low", "rate_high"
    ) == sorted(
        (
            surrogate_key_of(name),
            sum(counts) / len(counts),
            exact_bootstrap_quantile(counts, 0.05),
            exact_bootstrap_quantile(counts, 0.95),
        )
        for name, counts in yellows_by_referee.items()
    )


def test_bootstrap_matches_normal_approximation_for_large_sample():
    low, high = bootstrap_mean_quantiles(
        np.array([2, 6]), np.array([50_000_000] * 2), (0.05, 0.95)
    )
    assert (4 - low, high - 4) == pytest.approx([1.645 * 2 / 10_000] * 2, rel=1e-3)


@pytest.mark.parametrize("meetings_per_pair", [2, 2000])
def test_card_factors_converge_to_fixed_point(spark, meetings_per_pair):
    rng = np.random.default_rng(2)
    appearances = rng.integers(0, meetings_per_pair + 1, (12, 16)) * np.kron(
        np.eye(2, dtype=int), np.ones((6, 8), dtype=int)
    )
    appearances[0] += meetings_per_pair
    cards = rng.poisson(
        appearances * np.outer(rng.uniform(0.2, 4, 12), rng.uniform(0.5, 2, 16))
    )
    mean_rate = cards.sum() / appearances.sum()
    team_factors = np.ones(16)
    for _ in range(100_000):
        referee_factors = (cards.sum(axis=1) + 20) / (
            mean_rate * appearances @ team_factors + 20
        )
        team_factors = (cards.sum(axis=0) + 20) / (
            mean_rate * referee_factors @ appearances + 20
        )

    pairs_df = create_literal_df(
        spark,
        [
            (f"{r:02}", f"{t:02}", int(appearances[r, t]), int(cards[r, t]))
            for r, t in zip(*appearances.nonzero())
        ],
        "arbitro_id string, equipo_id string, n_appearances long, observed long",
    )
    actual = [
        factor
        for _, _, factor in collect_sorted_rows(
            card_factors.fit_factors(pairs_df, 5e-4), "entity", "entity_id", "factor"
        )
    ]
    assert actual == pytest.approx([*referee_factors, *team_factors], rel=1e-3)


def test_card_factors_count_only_finished_matches_and_each_teams_own_yellows(
    spark, make_inputs
):
    cards = (
        [make_event(10, 1)] * 6
        + [make_event(10, 2)] * 2
        + [make_event(11, 1), make_event(10, 3), make_event(10), None]
    )
    excluded_cases = [
        {"status": "PreMatch"},
        {"referee": None},
        {"away": 1},
        {"away": None},
    ]
    rows = [
        make_raw_row(f"m{n}", make_document(season=None, events=cards, **overrides))
        for n, overrides in enumerate([{}, *excluded_cases])
    ]
    actual = collect_sorted_rows(
        analyses.adjusted_card_factors(
            spark, make_inputs(raw_partido=rows).folder
        ).drop("entity")
    )
    assert {row[0]: row[1:] for row in actual} == {
        surrogate_key_of("Ref A"): (2, 8, pytest.approx(1, rel=1e-3)),
        surrogate_key_of(1): (1, 6, pytest.approx(26 / 24, rel=1e-3)),
        surrogate_key_of(2): (1, 2, pytest.approx(22 / 24, rel=1e-3)),
    }


def test_comment_classifier_fits_on_training_rows_only(make_payloads):
    templates = {
        6: "Falta de {} (Norte).",
        20: "Amarilla para {} (Sur) por una falta.",
        31: "{} añade 4 minutos",
    }

    def fit_and_predict(test_label_fn):
        rows = []
        for i in range(40):
            key, name = f"m{i}", f"Ana {'ABCD'[i % 4]}il"
            label_fn = test_label_fn if is_held_out(key) else lambda kind: kind
            comments = [
                make_comment(label_fn(kind), text.format(name))
                for kind, text in templates.items()
            ]
            comments += [
                make_comment(None, f"Dura falta de {name} (Sur)."),
                make_comment(None, ""),
                make_comment(6, None),
                None,
            ]
            rows.append(make_raw_row(key, make_document(comments=comments)))
        return comment_kinds.classify_comment_kinds(make_payloads(*rows))

    predictions_df = fit_and_predict(lambda kind: kind)
    assert collect_sorted_rows(
        comment_kinds.classifier_accuracy(predictions_df),
        "accuracy",
        "baseline_accuracy",
    ) == [(1.0, 1 / 3)]
    unlabelled_predictions = dict(
        collect_sorted_rows(
            predictions_df.filter("data_split = 'unlabelled'"),
            "comment_pos",
            "predicted_kind",
        )
    )
    assert unlabelled_predictions[3] == 6
    assert unlabelled_predictions[4] in templates
    columns = ("partido_id", "comment_pos", "predicted_kind")
    assert collect_sorted_rows(
        fit_and_predict(lambda kind: 99), *columns
    ) == collect_sorted_rows(predictions_df, *columns)


def test_expected_cards_model_beats_mean_baseline_without_label_leakage(make_payloads):
    def fit_and_predict(extra_test_cards):
        rng, rows = np.random.default_rng(4), []
        for i in range(300):
            key = f"m{i}"
            n_fouls = int(rng.integers(5, 40))
            strictness = i % 3
            n_cards = rng.poisson(
                0.15 * n_fouls + strictness
            ) + extra_test_cards * is_held_out(key)
            comments = [make_comment(6, "(Norte)")] * n_fouls + [
                make_comment(31, f"{10 ** (i % 9)} minutos")
            ]
            match = make_document(
                referee=[None, "A", "B"][strictness],
                events=[make_event(10, 1)] * n_cards,
                comments=comments,
            )
            rows.append(make_raw_row(key, match))
        return expected_cards.expected_cards_model(make_payloads(*rows))

    predictions_df = fit_and_predict(0)
    errors = expected_cards.prediction_error(predictions_df).first()
    assert errors.squared_error < 0.8 * errors.baseline_squared_error
    columns = ("partido_id", "expected_amarillas")
    assert collect_sorted_rows(fit_and_predict(9), *columns) == collect_sorted_rows(
        predictions_df, *columns
    )


def test_models_predict_null_without_training_rows(make_payloads):
    key = next(key for key in map(str, range(99)) if is_held_out(key))
    payloads = make_payloads(
        make_raw_row(key, make_document(comments=[make_comment(6, "(Norte)")]))
    )
    assert collect_sorted_rows(
        comment_kinds.classify_comment_kinds(payloads), "predicted_kind"
    ) == [(None,)]
    assert collect_sorted_rows(
        expected_cards.expected_cards_model(payloads), "expected_amarillas"
    ) == [(None,)]


def compute_referee_styles(spark, totals):
    """Return style cluster IDs in referee order, given (matches, yellow cards, fouls, penalties) totals."""
    schema = "arbitro_id int, temporada_id int, partidos_dirigidos long, "
    schema += "total_amarillas long, total_faltas long, total_penaltis long"
    totals_df = create_literal_df(
        spark, [(referee_id, 0, *row) for referee_id, row in enumerate(totals)], schema
    )
    return [
        cluster_id
        for _, cluster_id in collect_sorted_rows(
            referee_styles.referee_style_clusters(totals_df), "arbitro_id", "cluster_id"
        )
    ]


def test_style_clustering_recovers_synthetic_clusters(spark):
    rng = random.Random(6)
    centroids = [(100, 1500), (300, 3500), (600, 1500), (800, 3500)]
    totals = [
        (100, cards + rng.randint(-20, 20), fouls + rng.randint(-60, 60), 30)
        for cards, fouls in centroids * 15
    ]
    assert compute_referee_styles(spark, totals) == [0, 1, 2, 3] * 15


def test_style_clustering_converges_with_low_inertia_on_full_league(spark, data_root):
    styles_df = analyses.referee_style_clusters(spark, str(data_root / "sf0.01"))
    rows = np.array(
        collect_sorted_rows(
            styles_df, "cluster_id", "rate_amarillas", "rate_faltas", "rate_penaltis"
        )
    )
    labels = rows[:, 0].astype(int)
    points = (rows[:, 1:] - rows[:, 1:].mean(axis=0)) / rows[:, 1:].std(axis=0)
    centroids = np.array(
        [points[labels == cluster_id].mean(axis=0) for cluster_id in range(4)]
    )
    assert ((points - centroids[labels]) ** 2).sum() < 0.5 * (points**2).sum()
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).all()


def test_style_clustering_handles_fewer_distinct_points_than_clusters(spark):
    assert compute_referee_styles(
        spark, [(3, 9, 60, 0), (6, 18, 120, 0), (3, 3, 60, 0), (2, 50, 0, 9)]
    ) == [1, 1, 0]
    assert compute_referee_styles(spark, [(2, 50, 0, 9)]) == []
