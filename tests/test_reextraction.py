"""Tests for payload re-extraction from stored pages and for ranking coverage metrics."""

import json

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    make_comment,
    make_document,
    make_event,
    page,
    payload,
    make_raw_row,
)
from tests.compare import collect_rows, collect_sorted_rows
from whistlebook.functions.json_values import json_equals
from whistlebook.operators.pages.extraction import raw_records
from whistlebook.plans.incremental import RANKING, UNRANKED_MATCHES
from whistlebook.plans.reextraction import rebuild_payloads
from whistlebook.plans.warehouse import Warehouse
from whistlebook.queries import jobs
from whistlebook.sources.constants import create_literal_df
from whistlebook.sources.inputs import InputTables

UNCHANGED_COLUMNS = (
    "id",
    "fuente",
    "partido_natural_key",
    "source_url",
    "fetched_at",
    "http_status",
    "raw_html",
    "error",
)


def test_json_is_compared_by_value(spark):
    def nest_deeply(inner):
        return '[{"a":' * 6000 + inner + "}]" * 6000

    equal_pairs = [
        ('{"a":1,"b":"ñ"}', ' { "b": "\\u00f1", "a": 7, "a": 1.0 }'),
        ("1e2", "100"),
        ("-0", "0.0"),
    ]
    equal_pairs += [
        (nest_deeply("1"), nest_deeply(" 1.00")),
        ("7" * 5000, "7" * 5000 + ".0"),
    ]
    unequal_pairs = [
        ("1", "true"),
        ("1", '"1"'),
        ("[1]", "1"),
        ("[1,2]", "[2,1]"),
        ('"a"', '"A"'),
        ('{"a":null}', "{}"),
    ]
    unequal_pairs += [
        (nest_deeply("1"), nest_deeply("2")),
        ("1" * 50, "1" * 49 + "2"),
        ("[]", "{}"),
        ("{}", "{} x"),
        ("NaN", " NaN"),
    ]
    cases = [(*pair, pair in equal_pairs) for pair in equal_pairs + unequal_pairs] + [
        (None, "1", None)
    ]
    df = create_literal_df(spark, cases, "one string, other string, expected boolean")
    assert collect_rows(
        df.select(json_equals(F.col("one"), F.col("other")))
    ) == collect_rows(df, "expected")


def test_reextraction_reports_each_outcome_and_is_idempotent(
    spark, make_inputs, tmp_path
):
    stored_pages = {
        "changed": {"raw_html": page({"n": 1}), "payload_json": payload({"n": 2})},
        "changed from broken": {"raw_html": page({}), "payload_json": "{"},
        "gained": {
            "raw_html": '<script type="application/json">7</script>',
            "fuente": "espejo.example",
        },
        "kept error page": {"raw_html": page({}), "http_status": 503},
        "kept without page": {"payload_json": "{", "extraction_method": "next_data"},
        "lost": {
            "raw_html": "",
            "payload_json": payload({}),
            "extraction_method": "next_data",
        },
        "no_json": {"raw_html": "<p>"},
        "same": {
            "raw_html": page({"a": 1, "b": 2}),
            "payload_json": payload({"b": 2.0, "a": 1}),
        },
    }
    inputs = make_inputs(
        raw_partido=[
            make_raw_row(key, **columns) for key, columns in stored_pages.items()
        ]
    )
    outcomes = jobs.reextract_stored_pages(spark, inputs.folder, str(tmp_path))
    expected_methods = [
        "next_data",
        "next_data",
        "other_json_scripts",
        None,
        "next_data",
        None,
        None,
        "next_data",
    ]
    assert collect_sorted_rows(
        outcomes, "partido_natural_key", "outcome", "extraction_method", "has_payload"
    ) == [
        (key, key.split()[0], method, method is not None)
        for key, method in zip(stored_pages, expected_methods)
    ]
    rebuilt_df = Warehouse(spark, tmp_path).raw.read()
    rerun_warehouse = Warehouse(spark, tmp_path / "again")
    assert collect_sorted_rows(rebuilt_df, *UNCHANGED_COLUMNS) == collect_sorted_rows(
        inputs.read("raw_partido"), *UNCHANGED_COLUMNS
    )
    rerun_outcomes = rebuild_payloads(
        rebuilt_df, rerun_warehouse.raw, rerun_warehouse.findings
    )
    assert set(collect_rows(rerun_outcomes, "outcome")) == {
        ("kept",),
        ("no_json",),
        ("same",),
    }


def test_reextraction_matches_extraction_from_fresh_responses(spark, data_root):
    raw_df = InputTables(spark, data_root / "sf0.01").read("raw_partido")
    responses_df = raw_df.selectExpr(
        "id AS seq", "source_url AS url", "'' AS slug", "raw_html AS html", "*"
    )
    fresh_payloads = dict(
        collect_rows(
            raw_records(responses_df.drop("payload_json")), "seq", "payload_json"
        )
    )

    def get_expected_outcome(row_id, status, html, stored_payload):
        if status != 200 or html is None:
            return "kept"
        if stored_payload is None or fresh_payloads[row_id] is None:
            return (
                "lost"
                if stored_payload is not None
                else "gained" if fresh_payloads[row_id] else "no_json"
            )
        try:
            return (
                "same"
                if json.loads(stored_payload) == json.loads(fresh_payloads[row_id])
                else "changed"
            )
        except ValueError:
            return "changed"

    expected = [
        (row[0], get_expected_outcome(*row))
        for row in collect_sorted_rows(
            raw_df, "id", "http_status", "raw_html", "payload_json"
        )
    ]
    assert (
        collect_sorted_rows(
            jobs.reextract_stored_pages(spark, str(data_root / "sf0.01")),
            "id",
            "outcome",
        )
        == expected
    )


def test_each_incident_is_ranked_or_excluded_by_first_applicable_reason(
    spark, make_inputs, tmp_path
):
    feeds = {
        "events": [
            make_event(10, 1),
            make_event(10, 9),
            make_event(2, 1),
            make_event(4, 9),
            make_event(15, decision="cancelled"),
        ],
        "comments": [
            make_comment(6, "Falta (Norte)"),
            make_comment(6, "Falta (Norte)"),
            make_comment(6, "Falta (Nadie)"),
        ],
    }
    matches = {
        "ranked": make_document(**feeds),
        "one side": make_document(away=None, **feeds),
        "no referee": make_document(referee=None, **feeds),
        "no season": make_document(season=None, **feeds),
        "neither": make_document(season=None, referee=None, **feeds),
    }
    input_dir = make_inputs(
        raw_partido=[make_raw_row(key, data) for key, data in matches.items()]
    ).folder
    coverage_df = jobs.publish_methodology(spark, input_dir, str(tmp_path)).drop(
        "temporada_id"
    )
    actual = {row[:2]: row[2:] for row in collect_rows(coverage_df)}
    one_third = pytest.approx(1 / 3)
    assert len(actual) == 14
    assert actual["2025-26", "partidos"] == (3, 1, 0, 0, 2, one_third)
    assert actual["2025-26", "amarillas"] == (6, 2, 0, 0, 4, one_third)
    assert actual["2025-26", "penaltis"] == (6, 2, 0, 2, 2, one_third)
    assert actual["2025-26", "faltas"] == (9, 3, 0, 4, 2, one_third)
    assert actual["2025-26", "rojas_directas"] == (0, 0, 0, 0, 0, None)
    assert actual[None, "faltas"] == (6, 3, 3, 0, 0, 0.5)
    silver = Warehouse(spark, tmp_path).silver
    total_columns = (
        "partidos_dirigidos",
        "total_amarillas",
        "total_penaltis",
        "total_faltas",
    )
    assert collect_sorted_rows(silver.read(RANKING), *total_columns) == [(2, 4, 2, 2)]
    expected_unranked = [
        ("neither", "no_referee"),
        ("no referee", "no_referee"),
        ("no season", "no_season"),
    ]
    assert (
        collect_sorted_rows(silver.read(UNRANKED_MATCHES), "slug", "reason")
        == expected_unranked
    )
