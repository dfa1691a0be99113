"""Tests for dimension and fact tables, using the hand-computed golden dataset and synthetic edge cases."""

from datetime import date

from tests.builders import (
    make_comment,
    make_document,
    make_event,
    surrogate_key_of,
    make_raw_row,
)
from tests.compare import collect_sorted_rows
from whistlebook.queries import relations


def test_dim_season(spark, golden_dir):
    assert collect_sorted_rows(
        relations.dim_season(spark, golden_dir).drop("temporada_id")
    ) == [
        ("1999-00", date(1999, 8, 21), date(1999, 8, 21), 1),
        ("2025-26", date(2025, 8, 15), date(2025, 9, 6), 4),
    ]


def test_dim_match_uses_utc_dates_and_keeps_matches_without_referee(spark, golden_dir):
    assert collect_sorted_rows(
        relations.dim_match(spark, golden_dir), "slug", "fecha", "arbitro_principal_id"
    ) == [
        ("g1", date(2025, 8, 15), surrogate_key_of("Ref A")),
        ("g2", date(2025, 8, 23), surrogate_key_of("Ref A")),
        ("g3", date(2025, 8, 30), surrogate_key_of("Ref B")),
        ("g4", date(2025, 9, 6), None),
        ("g5", date(1999, 8, 21), surrogate_key_of("Ref A")),
    ]


def test_fact_cards(spark, golden_dir):
    columns = ("feed_event_id", "tipo", "minuto", "es_tiempo_anadido", "jugador_id")
    assert collect_sorted_rows(relations.fact_cards(spark, golden_dir), *columns) == [
        (101, "amarilla", 12, False, surrogate_key_of("Uno")),
        (102, "segunda_amarilla", 90, True, surrogate_key_of("Uno")),
        (201, "amarilla", 40, None, None),
        (202, "roja_directa", 60, False, surrogate_key_of("Uno")),
        (206, "amarilla", 80, False, surrogate_key_of("Tres")),
        (401, "amarilla", 5, False, surrogate_key_of("Dos")),
        (501, "amarilla", 15, False, surrogate_key_of("Cuatro")),
    ]


def test_fact_var_reviews(spark, golden_dir):
    columns = ("feed_event_id", "tipo_decision_revisada", "resultado", "arbitro_var_id")
    assert collect_sorted_rows(
        relations.fact_var_reviews(spark, golden_dir), *columns
    ) == [
        (104, "penalti", "modifica", surrogate_key_of("Ref C")),
        (204, "tarjeta", "confirma", surrogate_key_of("Ref B")),
        (205, "gol", None, surrogate_key_of("Ref B")),
    ]


def test_team_key_resolves_if_team_appears_in_any_match(spark, make_inputs):
    teams = (1, 2, 3, 99, None)
    events = [
        make_event(kind, team, minute=minute)
        for kind in (10, 4)
        for minute, team in enumerate(teams)
    ]
    folder = make_inputs(
        raw_partido=[
            make_raw_row("a", make_document(events=events)),
            make_raw_row("b", make_document(home=3)),
        ]
    ).folder
    assert collect_sorted_rows(
        relations.fact_cards(spark, folder), "minuto", "equipo_id"
    ) == [
        (0, surrogate_key_of(1)),
        (1, surrogate_key_of(2)),
        (2, surrogate_key_of(3)),
        (3, None),
        (4, None),
    ]
    assert collect_sorted_rows(
        relations.fact_penalties(spark, folder),
        "minuto",
        "equipo_a_favor_id",
        "equipo_en_contra_id",
    ) == [
        (0, surrogate_key_of(1), surrogate_key_of(2)),
        (1, surrogate_key_of(2), surrogate_key_of(1)),
        (2, surrogate_key_of(3), surrogate_key_of(1)),
    ]


def test_fouls_are_attributed_by_canonical_team_name(spark, make_inputs):
    home = (surrogate_key_of(1), False)
    away = (surrogate_key_of(2), False)
    ambiguous = (surrogate_key_of(1), True)
    unmatched = (None, False)
    cases = {
        "(ÁGUILA)": home,
        "(aguila)": unmatched,
        "(Sur) sobre Uno (Águila)": away,
        "() (Sur)": away,
        "(Unión)": ambiguous,
        "(Antiguo)": unmatched,
        "(Sur )": unmatched,
        "(U%Sur)": away,
        "(_guila)": home,
        "(S.r)": unmatched,
        "(C.F. [B])": home,
        "(F. [_])": home,
        "(S\\ur%\\)": unmatched,
        f"({'%' * 200}x)": unmatched,
        "(Sur": unmatched,
        None: unmatched,
    }
    fouls = [make_comment(6, content) for content in cases]
    rows = [
        make_raw_row(
            "a", make_document((1, "Antiguo"), (2, "Unión Sur"), comments=fouls)
        ),
        make_raw_row(
            "renamed", make_document((1, "Unión Águila C.F. [B]"), None, comments=fouls)
        ),
    ]
    attributed = relations.attribute_fouls(spark, make_inputs(raw_partido=rows).folder)
    actual = collect_sorted_rows(attributed, "comment_pos", "equipo_id", "is_ambiguous")
    assert actual == [
        (position, *expected) for position, expected in enumerate(cases.values())
    ]


def test_added_time_is_max_of_parseable_announcements(spark, make_inputs):
    announcements = {
        "longest": ["3 minutos", "en el 45, 4\t minutos o 9 minutos"],
        "unreadable": [
            "4\u00a0minutos",
            "4 MINUTOS",
            "4minutos",
            "99999999999 minutos",
            None,
        ],
        "silent": [],
    }
    rows = [
        make_raw_row(
            key, make_document(comments=[make_comment(31, text) for text in texts])
        )
        for key, texts in announcements.items()
    ]
    added_time = relations.fact_added_time(spark, make_inputs(raw_partido=rows).folder)
    assert set(collect_sorted_rows(added_time)) == {
        (surrogate_key_of("longest"), 4, None),
        (surrogate_key_of("unreadable"), None, None),
    }
