"""Tests for match discovery from results pages and manually maintained manifests."""

from datetime import UTC, datetime

import pytest

from tests.builders import at_hour, page, make_results_page
from tests.compare import collect_sorted_rows
from whistlebook.operators.pages import manifests
from whistlebook.plans.ingest import MatchSelection, discover_matches
from whistlebook.sources.constants import create_literal_df
from whistlebook.sources.exports import read_manifest, write_manifest


def test_uses_only_latest_page_and_records_problems(make_inputs, findings):
    calendar = [
        (1, None),
        ("2", None),
        (2, None),
        (3, None),
        (4, None),
        (5, None),
        (None, None),
    ]
    first_page = make_results_page(1, {"a": "FullTime", None: "FullTime"}, calendar)
    pages = [
        first_page,
        first_page,
        make_results_page(2, {"stale": "FullTime"}),
        make_results_page(2, {"b": None}),
        make_results_page(3, {"lost": "FullTime"}),
        make_results_page(
            3, {"error page": "FullTime"}, http_status=503, fetched_at=at_hour(1)
        ),
        make_results_page(4, {}, html=page([])),
        make_results_page(9, {"off the calendar": "FullTime"}),
        make_results_page(1, {}, season="2024-25", http_status=None, html=None),
    ]
    result_pages = make_inputs(result_pages=pages).read("result_pages")

    by_season = discover_matches(
        result_pages, MatchSelection(whole_seasons=True), findings
    )
    assert collect_sorted_rows(by_season, "jornada", "slug", "status") == [
        (1, "a", "FullTime"),
        (2, "b", None),
        (2, "b", None),
    ]
    assert collect_sorted_rows(
        findings.read("discovery_problems"), "season", "jornada", "problem"
    ) == [
        ("2024-25", 1, "network_failure"),
        ("2024-25", 1, "no_calendar"),
        ("2025-26", None, "no_good_page"),
        ("2025-26", 1, "no_slug"),
        ("2025-26", 3, "http_503"),
        ("2025-26", 3, "no_good_page"),
        ("2025-26", 4, "no_good_page"),
        ("2025-26", 4, "no_page_data"),
        ("2025-26", 5, "no_good_page"),
    ]

    by_round = discover_matches(
        result_pages, MatchSelection(rounds=[2, 9], only_played=True), findings
    )
    assert collect_sorted_rows(by_round, "url") == [
        ("https://liga.example/partido/off the calendar",)
    ]


def test_lookback_window_bounds_are_inclusive(make_inputs, findings):
    dates = [
        "2026-04-05T23:59:59Z",
        "2026-04-06T02:00:00+02:00",
        "2026-04-20T00:00:00Z",
        "2026-04-20T00:00:01Z",
        None,
    ]
    calendar = list(enumerate(dates, 1))
    pages = [
        make_results_page(week, {f"m{week}": "FullTime"}, calendar)
        for week, _ in calendar
    ]
    selection = MatchSelection(as_of=datetime(2026, 4, 20, tzinfo=UTC))
    recent_matches = discover_matches(
        make_inputs(result_pages=pages).read("result_pages"), selection, findings
    )
    assert collect_sorted_rows(recent_matches, "slug") == [("m2",), ("m3",)]


@pytest.mark.parametrize(
    ("selection", "mode"),
    [
        (MatchSelection(whole_seasons=True, as_of=at_hour(0), rounds=[1]), "season"),
        (MatchSelection(as_of=at_hour(0), rounds=[1]), "recent"),
        (MatchSelection(rounds=[1], manifest="list"), "round"),
        (MatchSelection(), "manifest"),
    ],
)
def test_selection_mode_precedence(selection, mode):
    assert selection.mode == mode


def test_normalizes_and_validates_manifest_entries(make_inputs):
    invalid = (None, None, False)
    cases = {
        ' "https://a.example/\\u00f1" ': (
            "https://a.example/ñ",
            "https://a.example/ñ",
            True,
        ),
        '{"slug": "~s \\"1\\"", "url": "u ", "nota": {"url": 1}}': (
            '~s "1"',
            "u ",
            True,
        ),
        '{"slug": "", "url": "u"}': ("u", "u", True),
        '{"slug": 7, "url": "7"}': ("7", "7", True),
        '{"slug": "s"}': invalid,
        '{"slug": "s", "url": 7}': invalid,
        '{"url": ""}': invalid,
        '[{"url": "u"}]': invalid,
        '{"url": "u"': invalid,
        '"u", "slug": "s"': invalid,
        "https://a.example/unquoted": invalid,
        None: invalid,
    }
    rows = [
        {"entry_id": entry_id, "manifest": "m", "entry_json": text}
        for entry_id, text in enumerate(cases)
    ]
    entries = make_inputs(manifest_entries=rows).read("manifest_entries")
    normalized = collect_sorted_rows(
        manifests.normalize_manifest(entries).drop("manifest")
    )
    assert normalized == [
        (entry_id, *expected) for entry_id, expected in enumerate(cases.values())
    ]
    with pytest.raises(manifests.InvalidManifestError, match="Entry 4 of m"):
        manifests.normalize_manifest(entries, strict=True)


def test_manifest_round_trips_after_overwrite(spark, tmp_path):
    schema = "slug string, url string, status string"
    matches = [('ñ "x"\n\\', "https://a.example/é", "FullTime")] * 2 + [
        ("b", "https://a.example/b", None)
    ]
    write_manifest(create_literal_df(spark, [("old", "old", "old")], schema), tmp_path)
    write_manifest(create_literal_df(spark, matches, schema), tmp_path)
    reloaded = manifests.normalize_manifest(
        read_manifest(spark, tmp_path), strict=True, extra_members=["status"]
    )
    assert collect_sorted_rows(reloaded, "slug", "url", "status") == sorted(matches)
