"""Tests that data quality rules, audits and reconciliation checks detect injected errors."""

from datetime import date

from tests.builders import (
    at_hour,
    make_document,
    make_event,
    surrogate_key_of,
    make_raw_row,
    make_response,
    make_results_page,
)
from tests.compare import collect_sorted_rows
from whistlebook.operators.quality import data_tests
from whistlebook.operators.quality.data_tests import (
    AcceptedValues,
    NotNull,
    Relationship,
    Unique,
)
from whistlebook.queries import checks
from whistlebook.sources.constants import create_literal_df


def test_violation_counts_per_rule_type(spark):
    child_rows = [
        ("a", 1, "ok"),
        ("b", 9, "OK"),
        ("b", 9, "OK"),
        ("c", None, None),
        ("c", None, None),
        (None, None, ""),
    ]
    relations = {
        "child": create_literal_df(
            spark, child_rows, "owner string, parent_id int, label string"
        ),
        "parent": create_literal_df(spark, [(1,), (1,), (None,)], "id long"),
    }
    rules = [
        NotNull("child", "parent_id", owner="owner"),
        Unique("child", "parent_id"),
        Unique("child", "parent_id,label"),
        Relationship("child", "parent_id", "parent", "id"),
        AcceptedValues("child", "label", ("ok", "")),
        AcceptedValues("parent", "id", (1,)),
    ]
    violations_df = data_tests.find_violations(relations, rules)
    assert collect_sorted_rows(violations_df, "test_name", "value", "n_rows") == [
        ("accepted_values", "OK", 2),
        ("not_null", None, 1),
        ("not_null", "c", 2),
        ("relationships", "9", 2),
        ("unique", ",", 2),
        ("unique", "9", 2),
        ("unique", "9,OK", 2),
    ]
    assert collect_sorted_rows(
        data_tests.summarize_violations(violations_df, rules)
    ) == [
        ("accepted_values", "child", "label", 1, False),
        ("accepted_values", "parent", "id", 0, True),
        ("not_null", "child", "parent_id", 3, False),
        ("relationships", "child", "parent_id", 2, False),
        ("unique", "child", "parent_id", 1, False),
        ("unique", "child", "parent_id,label", 2, False),
    ]


def test_refetch_audits(spark, make_inputs):
    match_with_cards = make_document(
        events=[make_event(10), make_event(12), make_event(1)]
    )
    input_dir = make_inputs(
        raw_partido=[
            make_raw_row("lost", match_with_cards),
            make_raw_row("gained"),
            make_raw_row(
                "late", make_document(status="Postponed"), fetched_at=at_hour(9)
            ),
            make_raw_row("tied", match_with_cards, fetched_at=at_hour(1)),
            make_raw_row("new", match_with_cards, fuente="espejo.example"),
        ],
        match_responses=[
            make_response(1, "lost", 1, match_with_cards),
            *[make_response(2, "lost", 1)] * 2,
            *(
                make_response(3 + n, key, 1, make_document())
                for n, key in enumerate(["gained", "late", "tied", "new"])
            ),
        ],
        result_pages=[
            make_results_page(
                1, dict.fromkeys(["lost", "gained", "late", "new"], "FullTime")
            )
        ],
    ).folder
    assert collect_sorted_rows(checks.refetch_change_audit(spark, input_dir)) == [
        ("gained", 1, 3, "payload_gained", None, 0),
        ("late", 1, 4, "ignored_late", 0, 0),
        ("lost", 2, 2, "payload_lost", 2, None),
        ("new", 1, 6, "inserted", None, 0),
        ("tied", 1, 5, "replaced", 2, 0),
    ]
    assert collect_sorted_rows(
        checks.refetch_worklist(spark, input_dir), "slug", "reason", "stored_status"
    ) == [
        ("gained", "no_payload", None),
        ("late", "not_final", "Postponed"),
        ("new", "absent", None),
    ]


def test_matches_are_reconciled_against_original_report(spark, make_inputs):
    def make_report(report_id, **overrides):
        defaults = {"match_date": date(2025, 8, 15), "home_code": 10, "away_code": 20}
        return (
            {"report_id": report_id, "published_at": at_hour(report_id)}
            | defaults
            | overrides
        )

    original = make_report(
        1, referee="NUÑEZ  GIL,José", cards=[{"lado": "local"}, None, {"lado": "Local"}]
    )
    amended = make_report(2)
    undated = make_report(3, match_date=None)
    return_leg = make_report(4, home_code=20, away_code=10)
    aliases = [(10, "7", 0), (10, "1", 1), (10, None, 2), (20, "10", 1), (20, "2", 1)]
    input_dir = make_inputs(
        raw_partido=[
            make_raw_row(
                "a",
                make_document(
                    referee="Jose Núñez Gil",
                    events=[make_event(10, 1), make_event(12, 2)],
                ),
            ),
            make_raw_row("undated", make_document(date=None)),
        ],
        match_reports=[original, original, amended, undated, return_leg],
        team_aliases=[
            {
                "federation_code": code,
                "feed_team_id": team,
                "captured_at": at_hour(hour),
            }
            for code, team, hour in aliases
        ],
    ).folder
    assert collect_sorted_rows(
        checks.link_match_reports(spark, input_dir),
        "report_id",
        "partido_id",
        "link_status",
    ) == [
        (None, surrogate_key_of("undated"), "no_report"),
        (1, surrogate_key_of("a"), "linked"),
        (3, None, "no_match"),
        (4, None, "no_match"),
    ]
    cards_df = checks.reconcile_cards_with_reports(spark, input_dir)
    assert collect_sorted_rows(cards_df, "lado", "feed_cards", "report_cards") == [
        ("local", 1, 1),
        ("visitante", 1, 0),
    ]
    assert collect_sorted_rows(
        checks.reconcile_referees_with_reports(spark, input_dir), "verdict"
    ) == [("same",)]
