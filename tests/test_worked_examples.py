"""Test query results against manually calculated expected values."""

from datetime import date
from itertools import count

import pytest

from tests.builders import (
    at_hour,
    make_comment,
    make_document,
    make_event,
    surrogate_key_of,
    make_raw_row,
    make_response,
    make_results_page,
    write_inputs,
)
from tests.compare import collect_rows, collect_sorted_rows
from whistlebook.plans.ingest import MatchSelection, ingest
from whistlebook.queries import (
    analyses,
    checks,
    jobs,
    pages,
    rankings,
    relations,
    streams,
)
from whistlebook.sources.findings import FindingsStore

VIDEO_REFEREE = "Vera O'Neil"
FOUL_COMMENTS = [
    make_comment(6, "Falta de Uno (Norte)."),
    make_comment(6, "Falta de Uno (Norte)."),
    make_comment(6, "Falta de Dos (Sur)."),
]
ADDED_TIME_COMMENTS = [
    make_comment(31, "Se añaden 2 minutos."),
    make_comment(31, "Se añaden 5 minutos.", "SecondHalf"),
]
OPENING_MATCH_EVENTS = [
    make_event(10, 1, "Uno", 10),
    make_event(19, minute=12, decision="cancelled"),
    make_event(10, 2, "Dos", 40),
    make_event(19, minute=40, decision="confirmed"),
    make_event(11, 2, "Dos", 70),
    make_event(20, minute=73, decision="cancelled"),
    make_event(2, 1, "Tres", 80),
    make_event(15, minute=81),
]


@pytest.fixture(scope="module")
def league(spark, tmp_path_factory):
    """Write three matches: two for Ref A (complete in round 1, sparse with a renamed club in round 6) and one without officials."""
    raw_rows = [
        make_raw_row(
            "opener",
            make_document(
                video=VIDEO_REFEREE,
                events=OPENING_MATCH_EVENTS,
                comments=FOUL_COMMENTS + ADDED_TIME_COMMENTS,
            ),
        ),
        make_raw_row(
            "late",
            make_document(
                3,
                (1, "Unión Norte"),
                week=6,
                events=[make_event(10, 3)],
                date="2025-09-20T19:00:00Z",
            ),
        ),
        make_raw_row(
            "bare",
            make_document(
                2, 3, None, week=39, comments=[make_comment(6, "Falta (Oeste).")]
            ),
        ),
        make_raw_row("broken", payload_json="{"),
        make_raw_row("empty", payload_json="{}", fuente="espejo.example"),
    ]
    report = {
        "report_id": 1,
        "published_at": at_hour(0),
        "match_date": date(2025, 8, 15),
        "home_code": 1,
        "away_code": 2,
    }
    return write_inputs(
        tmp_path_factory.mktemp("league"),
        raw_partido=raw_rows,
        match_responses=[make_response(1, "opener", 1, make_document())],
        result_pages=[
            make_results_page(
                1, dict.fromkeys(["opener", "bare", "absent"], "FullTime"), [(1, None)]
            )
        ],
        match_reports=[report | {"referee": "B, Ref", "cards": [{"lado": "local"}]}],
        team_aliases=[
            {
                "federation_code": team,
                "feed_team_id": str(team),
                "captured_at": at_hour(0),
            }
            for team in (1, 2)
        ],
    )


def test_dimensions(spark, league):
    teams = collect_sorted_rows(
        relations.dim_team(spark, league), "equipo_feed_id", "nombre_canonico"
    )
    assert teams == [(1, "Unión Norte"), (2, "Real Sur"), (3, "Atlético Villa Norte")]
    assert collect_sorted_rows(relations.dim_referee(spark, league)) == sorted(
        (surrogate_key_of(name), name) for name in ("Ref A", VIDEO_REFEREE)
    )
    assert collect_sorted_rows(
        relations.dim_player(spark, league), "nombre_canonico"
    ) == [("Dos",), ("Tres",), ("Uno",)]


def test_referee_profile(spark, league):
    metric_cols = (
        "partidos_dirigidos",
        "total_amarillas",
        "tasa_amarillas",
        "total_faltas",
        "decisiones_var_con_impacto",
    )
    assert collect_sorted_rows(
        rankings.referee_profile(spark, league), *metric_cols
    ) == [(2, 3, 1.5, 3, 2)]
    by_team = rankings.referee_team_profile(spark, league, "Ref A")
    assert collect_rows(
        by_team, "equipo", "total_amarillas", "total_penaltis_en_contra", "total_faltas"
    ) == [
        ("Atlético Villa Norte", 1, 0, 0),
        ("Real Sur", 1, 1, 1),
        ("Unión Norte", 1, 0, 2),
    ]
    by_review = rankings.referee_var_profile(spark, league, "Ref A", "2025-26")
    columns = ("tipo_decision_revisada", "total_modifica", "total_confirma")
    assert collect_sorted_rows(by_review, *columns) == [
        ("gol", 0, 0),
        ("tarjeta", 2, 1),
    ]


def test_round_range_profile_uses_team_names_from_all_rounds(spark, league):
    profile = rankings.referee_profile_by_round_range(spark, league).filter(
        "metric = 'amarillas'"
    )
    assert collect_sorted_rows(
        profile, "section", "item_no", "item", "total", "tasa"
    ) == [
        ("summary", 1, None, 2, 2.0),
        ("team", 1, "Real Sur", 1, None),
        ("team", 2, "Unión Norte", 1, None),
    ]


def test_review_matches_card_up_to_two_minutes_earlier(spark, league):
    columns = (
        "tipo",
        "n_shown",
        "n_reviewed",
        "n_revoked",
        "n_effective",
        "tasa_efectiva",
    )
    assert collect_sorted_rows(
        analyses.referee_effective_cards(spark, league), *columns
    ) == [
        ("amarilla", 3, 2, 1, 2, 1.0),
        ("roja_directa", 0, 0, 0, 0, 0.0),
        ("segunda_amarilla", 1, 0, 0, 1, 0.5),
    ]
    reviews = checks.check_var_card_consistency(spark, league)
    assert collect_sorted_rows(reviews, "minuto", "nearest_card_gap", "is_flagged") == [
        (12, 2, False),
        (73, 3, True),
    ]


def test_video_referees(spark, league):
    metric_cols = (
        "partidos",
        "total_revisiones",
        "total_modifica",
        "total_confirma",
        "tasa_modifica",
        "posicion",
    )
    assert collect_sorted_rows(
        analyses.video_referee_ranking(spark, league), *metric_cols
    ) == [(1, 4, 2, 1, 2.0, 1)]
    breakdown = analyses.video_referee_breakdown(spark, league)
    assert collect_sorted_rows(
        breakdown, "tipo_decision_revisada", *metric_cols[1:4]
    ) == [("gol", 1, 0, 0), ("tarjeta", 3, 2, 1)]
    profile = analyses.video_referee_profile(
        spark, league, VIDEO_REFEREE, "2025-26"
    ).filter("metric = 'modifica'")
    assert collect_rows(profile, "section", "item_no", "item", "total", "tasa") == [
        ("summary", 1, None, 2, 2.0),
        ("var", 1, "gol", 0, None),
        ("var", 2, "tarjeta", 2, None),
    ]
    assert analyses.video_referee_profile(spark, league, "Ref A").isEmpty()


def test_discipline_trend_and_ambiguous_fouls(spark, league):
    discipline = analyses.referee_discipline(spark, league)
    assert collect_sorted_rows(
        discipline, "amonestaciones", "expulsiones", "tasa_expulsiones"
    ) == [(4, 1, 0.5)]
    trend = collect_sorted_rows(
        analyses.referee_trend(spark, league),
        "match_no",
        "faltas",
        "running_amarillas",
        "last5_faltas",
    )
    assert trend == [(1, 3, 2, 3), (2, None, 1.5, 3)]
    ambiguous_fouls = checks.doubtful_foul_mentions(spark, league)
    assert collect_sorted_rows(ambiguous_fouls, "equipo_texto", "doubt", "n_fouls") == [
        ("Oeste", "fits_neither", 1)
    ]


def test_official_assignments_added_time_and_home_away_totals(spark, league):
    assignments = analyses.match_designations(spark, league)
    assert collect_sorted_rows(assignments, "role_id", "nombre", "n_in_role") == [
        (5, "Ref A", 1),
        (5, "Ref A", 1),
        (9, VIDEO_REFEREE, 1),
    ]
    added_time = analyses.referee_added_time_by_half(spark, league)
    assert collect_sorted_rows(
        added_time,
        "partidos_dirigidos",
        "promedio_minutos_primera",
        "promedio_minutos_segunda",
    ) == [(2, 2, 5)]
    totals_by_side = analyses.team_home_away_totals(spark, league).filter(
        f"equipo_id = '{surrogate_key_of(2)}'"
    )
    columns = (
        "lado",
        "partidos",
        "arbitros",
        "tarjetas",
        "penaltis_a_favor",
        "penaltis_en_contra",
        "faltas",
    )
    assert collect_sorted_rows(totals_by_side, *columns) == [
        ("local", 1, 0, 0, 0, 0, 0),
        ("visitante", 1, 1, 2, 0, 1, 1),
    ]


def test_reconciles_comments_with_stats_panel_and_events(spark, make_inputs):
    panel = {
        "stats": {
            "home": {"fk_foul_lost": 3, "fk_foul_won": 1},
            "away": {"fk_foul_lost": "1"},
        }
    }
    match = make_document(
        events=[make_event(10), make_event(10)],
        comments=[*FOUL_COMMENTS, make_comment(20, "Amarilla.")],
        data=panel,
    )
    input_dir = make_inputs(raw_partido=[make_raw_row("a", match)]).folder
    fouls = collect_sorted_rows(
        checks.reconcile_fouls_with_panel(spark, input_dir),
        "lado",
        "text_fouls",
        "difference",
        "is_mirrored",
    )
    assert fouls == [("local", 2, -1, None), ("visitante", 1, 0, True)]
    assert collect_sorted_rows(
        checks.reconcile_events_with_comments(spark, input_dir),
        "n_events",
        "n_comments",
    ) == [(2, 1)]


def test_validation_flags_every_finding_once(spark, league, tmp_path):
    assert collect_sorted_rows(
        checks.validate_and_flag(spark, league, str(tmp_path))
    ) == [
        ("absent", "completeness", "not_landed", 1, False),
        ("bare", "completeness", "added_time", 1, False),
        ("bare", "completeness", "fouls", 1, False),
        ("bare", "completeness", "referee", 1, False),
        ("bare", "range", "round", 1, False),
        ("bare", "report", "no_report", 1, False),
        ("late", "report", "no_report", 1, True),
        ("opener", "report", "cards", 1, True),
        ("opener", "report", "referee", 1, True),
        ("opener", "review", "no_card", 1, True),
    ]
    assert ("report", "no_report", 2) in collect_sorted_rows(
        FindingsStore(spark, tmp_path).read("flag_counts")
    )
    seasons = checks.season_completeness(spark, league)
    assert collect_sorted_rows(
        seasons, "n_expected", "n_landed", "n_with_referee", "n_complete"
    ) == [(3, 2, 1, 1)]
    invalid_payloads = checks.unreadable_payloads(spark, league)
    assert collect_sorted_rows(invalid_payloads, "partido_natural_key", "problem") == [
        ("broken", "invalid_json"),
        ("empty", "no_match"),
    ]


def test_multi_source_export_and_key_constraint_violations(spark, make_inputs):
    same_key_rows = [
        make_raw_row("a", make_document(), id=1),
        make_raw_row(
            "a", make_document(), id=2, fuente="espejo.example", raw_html="<p>"
        ),
    ]
    input_dir = make_inputs(
        raw_partido=[
            *same_key_rows,
            make_raw_row("b", make_document(), id=3),
            make_raw_row("", id=77),
        ]
    ).folder
    assert collect_sorted_rows(
        pages.export_raw(spark, input_dir), "id", "fuente", "file_name", "kind"
    ) == [
        (1, "liga.example", "a", "json"),
        (2, "espejo.example", "a", "html"),
        (2, "espejo.example", "a", "json"),
        (3, "liga.example", "b", "json"),
    ]
    assert collect_sorted_rows(
        checks.check_unique(spark, input_dir), "relation_name"
    ) == [("partido",)]
    null_key_dir = make_inputs(
        raw_partido=[make_raw_row("", id=77, partido_natural_key=None)]
    ).folder
    assert collect_sorted_rows(
        checks.check_not_null(spark, null_key_dir), "relation_name", "owner_id"
    ) == [("raw_partido", "77")]


def test_streaming_queries(spark, make_inputs):
    match_with_cards = make_document(events=[make_event(10), make_event(12)])
    two_weeks_in_hours = 14 * 24
    seq = count(1)
    fetches = [
        ("a", 0, make_document(status="PreMatch")),
        ("a", two_weeks_in_hours, match_with_cards),
        ("b", 0.5, None),
    ]
    fetches += [
        ("b", two_weeks_in_hours + 0.001, match_with_cards),
        ("b", two_weeks_in_hours + 0.5, make_document()),
    ]
    input_dir = make_inputs(
        match_responses=[make_response(next(seq), *fetch) for fetch in fetches] * 2,
        result_pages=[make_results_page(1, dict.fromkeys("ab", "FullTime"))],
    ).folder
    delays = streams.stream_capture_delay(spark, input_dir)
    assert collect_sorted_rows(delays) == [
        ("a", at_hour(0), at_hour(two_weeks_in_hours), two_weeks_in_hours * 3600),
        ("b", at_hour(0), None, None),
    ]
    hourly_health = streams.stream_fetch_health(spark, input_dir)
    assert collect_sorted_rows(hourly_health) == [
        (at_hour(0), 2, 1, 0, 1, 0, 0),
        (at_hour(two_weeks_in_hours), 3, 0, 0, 3, 0, 0),
    ]
    changes = collect_sorted_rows(
        streams.stream_status_changes(spark, input_dir),
        "seq",
        "previous_status",
        "status",
    )
    assert changes == [
        (1, None, "PreMatch"),
        (2, "PreMatch", "FullTime"),
        (4, None, "FullTime"),
    ]
    assert collect_sorted_rows(streams.stream_referee_totals(spark, input_dir)) == [
        ("Ref A", "2025", 2, 1, 0, 1, 0)
    ]


def test_served_results_reflect_each_update(spark, make_inputs):
    input_dir = make_inputs(
        raw_partido=[
            make_raw_row("a", make_document(events=[make_event(10, 1)])),
            make_raw_row("b", make_document(referee="Ref B")),
        ],
        match_responses=[
            make_response(
                1, "b", 1, make_document(referee="Ref B", events=[make_event(10)] * 3)
            ),
            make_response(2, "b", 3),
        ],
    ).folder
    served = jobs.serve_fresh_results(spark, input_dir, at_hour(2)).filter(
        "section = 'summary' AND metric = 'amarillas'"
    )
    assert collect_sorted_rows(
        served, "state_no", "posicion", "nombre_canonico", "total", "mediana_liga"
    ) == [
        (0, 1, "Ref A", 1, 0.5),
        (0, 2, "Ref B", 0, 0.5),
        (1, 1, "Ref B", 3, 2.0),
        (1, 2, "Ref A", 1, 2.0),
        (2, 1, "Ref A", 1, 1.0),
    ]


def test_dry_run_update_reports_diff(spark, make_inputs, tmp_path):
    card = make_event(10, 1, minute=5)
    input_dir = make_inputs(
        raw_partido=[
            make_raw_row("a", make_document(events=[card])),
            make_raw_row("bystander", make_document(comments=FOUL_COMMENTS)),
        ],
        match_responses=[
            make_response(1, "a", 1, make_document((1, "Zarza"), events=[card] * 3))
        ],
    ).folder
    assert collect_sorted_rows(
        jobs.trial_update_diff(spark, input_dir, str(tmp_path))
    ) == [
        ("equipo", surrogate_key_of(1), 1, 1, 1, 1),
        ("faltas_equipo_partido", surrogate_key_of("bystander"), 2, 1, 0, 1),
        ("tarjeta", surrogate_key_of("a"), 1, 3, 2, 0),
    ]
    findings = FindingsStore(spark, tmp_path / "findings")
    assert (
        findings.read("changed_rows").count(),
        findings.read("data_test_results").count(),
    ) == (4, 61)


def test_reconciliation_deduplicates_matches_events_and_referees(
    spark, make_inputs, tmp_path
):
    cards = [
        make_event(10, 1, id=5),
        make_event(12, 1, id=5),
        make_event(10, 1, id=None),
        make_event(10, 1, id=None),
    ]
    raw_rows = [
        make_raw_row("final", make_document(referee="José Núñez", events=cards), id=1),
        make_raw_row(
            "early",
            make_document(referee="José Núñez", status="FirstHalf", id=9),
            id=2,
            fetched_at=at_hour(5),
        ),
        make_raw_row("other", make_document(2, 1, "Jose Nunez"), id=3),
        make_raw_row("third", make_document(3, 1, "JOSÉ NÚÑEZ"), id=4),
    ]
    ranking = jobs.reconcile_and_rank(
        spark, make_inputs(raw_partido=raw_rows).folder, str(tmp_path)
    )
    metric_cols = (
        "partidos_dirigidos",
        "partidos_before",
        "total_amarillas",
        "total_rojas_directas",
    )
    assert collect_sorted_rows(ranking, "arbitro_id", *metric_cols) == [
        (surrogate_key_of("José Núñez"), 3, 2, 3, 0)
    ]
    findings = FindingsStore(spark, tmp_path / "findings")
    assert collect_sorted_rows(findings.read("rows_set_aside"), "id", "kept_id") == [
        (2, 1)
    ]
    assert collect_sorted_rows(findings.read("names_replaced"), "nombre_canonico") == [
        ("JOSÉ NÚÑEZ",),
        ("Jose Nunez",),
    ]
