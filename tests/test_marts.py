"""Tests for the referee ranking, the other data marts and their reports."""

import random
from fractions import Fraction
from math import floor
from statistics import median

import pytest

from tests.builders import (
    make_comment,
    make_document,
    make_event,
    surrogate_key_of,
    make_raw_row,
)
from tests.compare import collect_rows, collect_sorted_rows
from whistlebook.operators.warehouse import marts, reports
from whistlebook.operators.warehouse.ledger import (
    build_unified_facts,
    filter_by_round_range,
)
from whistlebook.queries import rankings
from whistlebook.queries.common import load_payloads
from whistlebook.sources.constants import create_literal_df
from whistlebook.sources.scratch import materialize


@pytest.fixture(scope="module")
def ledger(spark, golden_dir):
    return materialize(build_unified_facts(load_payloads(spark, golden_dir)), "ledger")


@pytest.fixture(scope="module")
def ranking(ledger):
    return materialize(marts.referee_ranking(ledger), "ranking")


def test_ranking(ranking):
    assert collect_sorted_rows(ranking.drop(*marts.RANKING_KEY)) == [
        (
            "Ref A",
            "1999-00",
            1,
            1,
            0,
            0,
            0,
            0,
            0,
            None,
            1.0,
            0.0,
            0.0,
            0.0,
            0.0,
            0.0,
            1.0,
            0.0,
        ),
        (
            "Ref A",
            "2025-26",
            2,
            3,
            1,
            1,
            2,
            5,
            1,
            5.5,
            1.5,
            0.5,
            0.5,
            1.0,
            2.5,
            0.5,
            0.75,
            1.25,
        ),
        (
            "Ref B",
            "2025-26",
            1,
            0,
            0,
            0,
            0,
            0,
            0,
            None,
            0.0,
            0.0,
            0.0,
            0.0,
            0.0,
            0.0,
            0.75,
            1.25,
        ),
    ]


def test_denominators_and_medians_respect_round_range_filter(ledger):
    filtered_ranking_df = marts.referee_ranking(filter_by_round_range(ledger, 2, 3))
    assert collect_sorted_rows(
        filtered_ranking_df,
        "nombre_canonico",
        "partidos_dirigidos",
        "tasa_amarillas",
        "mediana_liga_tasa_amarillas",
    ) == [
        ("Ref A", 1, 2.0, 1.0),
        ("Ref B", 1, 0.0, 1.0),
    ]


def test_match_summary_distinguishes_zero_from_null(ledger):
    columns = (
        "slug",
        "n_tarjetas",
        "n_penaltis",
        "n_faltas",
        "minutos_primera",
        "minutos_segunda",
        "n_eventos_var",
    )
    assert collect_sorted_rows(marts.match_summary(ledger), *columns) == [
        ("g1", 2, 1, 3, 1, 7, 1),
        ("g2", 3, 1, 2, None, 3, 2),
        ("g3", 0, 0, None, None, None, 0),
        ("g4", 1, 0, 1, None, None, 0),
        ("g5", 1, 0, None, None, None, 0),
    ]


def test_team_breakdown(ledger):
    assert set(collect_sorted_rows(marts.referee_team_breakdown(ledger))) == {
        (
            surrogate_key_of("Ref A"),
            surrogate_key_of(2025),
            surrogate_key_of(1),
            2,
            1,
            1,
            0,
            2,
            2,
        ),
        (
            surrogate_key_of("Ref A"),
            surrogate_key_of(2025),
            surrogate_key_of(2),
            0,
            0,
            0,
            1,
            0,
            1,
        ),
        (
            surrogate_key_of("Ref A"),
            surrogate_key_of(2025),
            surrogate_key_of(3),
            1,
            0,
            0,
            1,
            0,
            2,
        ),
        (
            surrogate_key_of("Ref A"),
            surrogate_key_of(1999),
            surrogate_key_of(3),
            1,
            0,
            0,
            0,
            0,
            0,
        ),
    }


def test_var_breakdown_and_event_timeline(ledger):
    reviews_df = marts.referee_var_breakdown(ledger).drop(*marts.RANKING_KEY)
    assert collect_sorted_rows(reviews_df) == [
        ("gol", 0, 0),
        ("penalti", 1, 0),
        ("tarjeta", 0, 1),
    ]
    match_events_df = marts.referee_events(ledger).filter(
        f"partido_id = '{surrogate_key_of('g2')}'"
    )
    assert collect_sorted_rows(
        match_events_df, "minuto", "tipo_evento", "equipo_id"
    ) == [
        (40, "amarilla", surrogate_key_of(3)),
        (45, "penalti", surrogate_key_of(3)),
        (60, "roja_directa", surrogate_key_of(1)),
        (61, "var_confirma", None),
        (70, None, None),
        (80, "amarilla", surrogate_key_of(1)),
    ]


def test_team_breakdown_has_zero_counts_for_null_season_or_team(make_payloads):
    null_key_facts_df = build_unified_facts(
        make_payloads(
            make_raw_row(
                "no season",
                make_document(
                    season=None,
                    events=[make_event(10, 1)],
                    comments=[make_comment(6, "(Norte)")],
                ),
            ),
            make_raw_row(
                "no rival", make_document(away=None, events=[make_event(2, 1)])
            ),
        )
    )
    assert set(
        collect_sorted_rows(
            marts.referee_team_breakdown(null_key_facts_df).drop("arbitro_id")
        )
    ) == {
        (None, surrogate_key_of(1), 0, 0, 0, 0, 0, 0),
        (surrogate_key_of(2025), surrogate_key_of(1), 0, 0, 0, 1, 0, 0),
        (surrogate_key_of(2025), None, 0, 0, 0, 0, 0, 0),
    }


def test_league_medians_match_exact_rational_arithmetic(spark):
    rng = random.Random(3)
    totals_by_season = {
        str(season): [
            (rng.randint(0, 60), rng.choice([1, 3, 8, 20, 40]))
            for _ in range(rng.randint(1, 8))
        ]
        for season in range(400)
    }
    totals_by_season["a half rounds up"] = [(41, 40)]
    totals_df = create_literal_df(
        spark,
        [
            (season, total, 0, n_matches)
            for season, referees in totals_by_season.items()
            for total, n_matches in referees
        ],
        "temporada_id string, total_amarillas long, total_faltas long, partidos_dirigidos long",
    )
    assert dict(
        collect_sorted_rows(
            marts.compute_league_medians(totals_df),
            "temporada_id",
            "mediana_liga_tasa_amarillas",
        )
    ) == {
        season: floor(
            100 * median(Fraction(*referee) for referee in referees) + Fraction(1, 2)
        )
        / 100
        for season, referees in totals_by_season.items()
    }


def test_leaderboard_and_directory_sort_order(make_payloads):
    yellow_counts = [
        ("Ávila", 2),
        ("Zapata", 2),
        ("de Mora", 1),
        ("de Mora", 2),
        ("Bravo", 0),
    ]
    rows = [
        make_raw_row(
            f"{name} {n}", make_document(referee=name, events=[make_event(10, 1)] * n)
        )
        for name, n in yellow_counts
    ]
    ranking_df = marts.referee_ranking(
        build_unified_facts(
            make_payloads(*rows, make_raw_row("old", make_document(season="2024")))
        )
    )

    def collect_names(report_df):
        return [name for (name,) in collect_rows(report_df, "nombre_canonico")]

    by_rate_df = reports.build_leaderboard_page(
        ranking_df, "amarillas", "rate", "2025-26"
    )
    by_total_df = reports.build_leaderboard_page(ranking_df, "amarillas", "total")
    ranked_names = collect_rows(by_rate_df, "posicion", "nombre_canonico")
    assert ranked_names == [(1, "Zapata"), (2, "Ávila"), (3, "de Mora"), (4, "Bravo")]
    assert collect_names(by_total_df) == [
        "Ref A",
        "de Mora",
        "Zapata",
        "Ávila",
        "Bravo",
    ]
    assert collect_names(reports.build_referee_directory(ranking_df)) == [
        "Bravo",
        "Ref A",
        "Zapata",
        "de Mora",
        "Ávila",
    ]


def test_match_summary_does_not_unpersist_cached_input(ledger):
    cached_df = filter_by_round_range(ledger, 1, 2).cache()
    marts.match_summary(cached_df)
    assert cached_df.storageLevel.useMemory
    cached_df.unpersist()


def test_leaderboard_rejects_unknown_metric(ranking):
    with pytest.raises(ValueError, match="corners"):
        reports.build_leaderboard_page(ranking, "corners")


def test_rate_versus_median(ranking):
    comparison_df = reports.compare_rates_to_median(ranking).filter(
        "metric = 'amarillas'"
    )
    assert collect_sorted_rows(comparison_df, "difference", "standing") == [
        (-0.75, "below"),
        (0.0, "equal"),
        (0.75, "above"),
    ]


def test_profile_lookup_matches_exact_name_with_special_characters(spark, make_inputs):
    # Use a synthetic name containing SQL and template metacharacters to check for injection.
    name = "O'Neill\" OR 1=1 -- {x} ${y} \\"
    events = [
        make_event(10, 2),
        make_event(10, 3),
        make_event(15, decision="confirmed"),
    ]
    rows = [
        make_raw_row("a", make_document(2, 3, name, events=events)),
        make_raw_row("b", make_document(events=[make_event(10, 1)])),
    ]
    profiles_df = rankings.referee_profile_pages(
        spark, make_inputs(raw_partido=rows).folder
    )
    assert collect_rows(
        reports.lookup_profile(profiles_df, name).filter("total > 0"),
        "section",
        "item",
        "metric",
        "total",
    ) == [
        ("summary", None, "amarillas", 2),
        ("summary", None, "partidos", 1),
        ("team", "Atlético Villa Norte", "amarillas", 1),
        ("team", "Real Sur", "amarillas", 1),
        ("var", "gol", "confirma", 1),
    ]
    assert reports.lookup_profile(profiles_df, name, "2024-25").isEmpty()
    assert reports.lookup_profile(profiles_df, "ref a").isEmpty()
