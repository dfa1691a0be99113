"""Tests that parse errors are reported and affect only the invalid value or element. Malformed inputs are synthetic."""

import json

import pytest

from tests.builders import (
    make_comment,
    make_document,
    make_event,
    payload,
    make_raw_row,
    make_response,
)
from tests.compare import executed_plan, collect_sorted_rows
from whistlebook.operators.pages.extraction import profile_payload_keys
from whistlebook.operators.pages.manifests import normalize_manifest
from whistlebook.operators.warehouse import staging
from whistlebook.queries import checks
from whistlebook.sources.findings import FindingsStore

# Valid JSON values that exceed each of the parser's default limits.
EXTREME_VALUES = {
    "deep arrays": "[" * 1100 + "]" * 1100,
    "deep objects": '{"]\\"[":' * 5000 + '"}"' + "}" * 5000,
    "long name": '{"' + "ñ\\u00f1" * 30_000 + '": 1}',
    "long number": "7" * 1100,
}
FAULT_COLUMNS = ("json_path", "fault", "json_type", "faulty_value")


def make_extreme_rows(page_data):
    """Build one raw row per extreme value, substituting it for every "?" placeholder in the document."""
    return [
        make_raw_row(name, payload_json=payload(page_data).replace('"?"', text))
        for name, text in EXTREME_VALUES.items()
    ]


def repeat_per_extreme_value(*rows):
    return [(name, *row) for name in EXTREME_VALUES for row in rows]


def test_extreme_unused_field_is_ignored_alongside_malformed_element(make_payloads):
    card = make_event(10, 1, "Uno", 12)
    foul = make_comment(6, "Falta (Norte)")
    document = make_document(
        events=[card, "x", card | {"extra": "?"}],
        comments=[{"extra": "?"} | foul, 5, foul],
    )
    payloads = make_payloads(*make_extreme_rows(document))
    events = collect_sorted_rows(
        staging.stage_events(payloads),
        "partido_natural_key",
        "event_pos",
        "kind_id",
        "jugador_nombre",
    )
    assert events == repeat_per_extreme_value(
        (0, 10, "Uno"), (1, None, None), (2, 10, "Uno")
    )
    comments = collect_sorted_rows(
        staging.stage_comments(payloads),
        "partido_natural_key",
        "comment_pos",
        "kind_id",
    )
    assert comments == repeat_per_extreme_value((0, 6), (1, None), (2, 6))
    assert collect_sorted_rows(
        staging.feed_faults(payloads)
    ) == repeat_per_extreme_value(
        ("data.comments[1]", "not_object", "number", "5"),
        ("events[1]", "not_object", "string", "x"),
    )


def test_extreme_value_in_numeric_field_nulls_only_that_field(make_payloads):
    payloads = make_payloads(
        *make_extreme_rows(
            make_document(
                events=[make_event(10, 1, id="?", minute=3), make_event(12, id=2)]
            )
        )
    )
    events = collect_sorted_rows(
        staging.stage_events(payloads),
        "partido_natural_key",
        "kind_id",
        "feed_event_id",
        "minuto",
    )
    assert events == repeat_per_extreme_value((10, None, 3), (12, 2, None))
    json_types = ["array", "object", "object", "number"]
    assert collect_sorted_rows(
        staging.feed_faults(payloads), "partido_natural_key", *FAULT_COLUMNS[:3]
    ) == [
        (name, "events[0].id", "unreadable", json_type)
        for name, json_type in zip(EXTREME_VALUES, json_types)
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_reports_each_parse_error_type_with_its_value(make_payloads, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    card = make_event(10, "1", minute="12")
    events = [
        card,
        None,
        json.dumps(card),
        [1],
        True,
        *[make_event("x", {}, minute=2**31, clock="?")] * 2,
        {"lineup": 3},
    ]
    malformed = make_document(
        week=40_000,
        date="por fijar",
        events=events,
        persons_role=[{"role": {"id": ""}}],
    )
    malformed["data"] = {"null": "null", "comments": None}
    payloads = make_payloads(make_raw_row("a", malformed))
    repeated_errors = [
        ("lineup.team.id", "object", "{}"),
        ("match_event_kind.id", "string", "x"),
    ]
    repeated_errors.append(("minute", "number", "2147483648"))
    parse_errors = staging.feed_faults(payloads)
    assert collect_sorted_rows(parse_errors, *FAULT_COLUMNS) == [
        ("data.comments", "not_array", "null", "null"),
        ("events[1]", "not_object", "null", "null"),
        ("events[2]", "not_object", "string", json.dumps(card)),
        ("events[3]", "not_object", "array", "[1]"),
        ("events[4]", "not_object", "boolean", "true"),
        *(
            (f"events[{i}].{path}", "unreadable", *details)
            for i in (5, 6)
            for path, *details in repeated_errors
        ),
        ("match.date", "unreadable", "string", "por fijar"),
        ("match.gameweek.week", "unreadable", "number", "40000"),
        ("match.persons_role[0].role.id", "unreadable", "string", ""),
    ]
    assert collect_sorted_rows(
        staging.stage_events(payloads).dropna(subset="kind_id"), "event_pos", "minuto"
    ) == [(0, 12)]
    assert "Exchange" not in executed_plan(parse_errors)


def test_ignores_missing_or_implausible_values_and_reports_missing_document_once(
    make_payloads,
):
    truncated = payload(make_document(events=["x"]))[:-1]
    without_document = [
        truncated,
        "",
        "null",
        '{"other_json_scripts": [1]}',
        payload([]),
        payload("{}"),
        payload(None),
    ]
    valid_documents = [
        {},
        {"match": 7, "data": None},
        make_document(id=None, week=-3, events=[{}, make_event(99, minute=900)]),
    ]
    rows = [
        make_raw_row(str(i), payload_json=text)
        for i, text in enumerate(without_document + [*map(payload, valid_documents)])
    ]
    payloads = make_payloads(
        *rows, make_raw_row("text", {"events": "[]", "data": {"comments": {"a": 1}}})
    )
    assert collect_sorted_rows(staging.feed_faults(payloads), *FAULT_COLUMNS) == [
        *(("", "no_document", None, text) for text in sorted(without_document)),
        ("data.comments", "not_array", "object", '{"a":1}'),
        ("events", "not_array", "string", "[]"),
    ]


def test_each_run_overwrites_previous_quarantine(spark, make_inputs, tmp_path):
    for week in ("primera", "segunda"):
        folder = make_inputs(
            raw_partido=[make_raw_row("a", make_document(week=week))]
        ).folder
        checks.quarantine_feed_faults(spark, folder, str(tmp_path))
    assert collect_sorted_rows(
        FindingsStore(spark, tmp_path).read("feed_faults"), "faulty_value"
    ) == [("segunda",)]


def test_key_profiling_and_manifest_parsing_tolerate_extreme_values(make_inputs):
    bodies = [
        f'{{"b": {text}, "\\u0061" : "\\"c\\": [", "b": {{"d": []}}}}'
        for text in EXTREME_VALUES.values()
    ]
    bodies += [EXTREME_VALUES["long name"], EXTREME_VALUES["deep arrays"]]
    html = "".join(
        f'<script type="application/json">{body}</script>' for body in bodies
    )
    entries = [
        f'{{"nota": {text}, "url": "u", "slug": "s"}}'
        for text in EXTREME_VALUES.values()
    ]
    entries += [f'{{"slug": {text}, "url": "u"}}' for text in EXTREME_VALUES.values()]
    inputs = make_inputs(
        match_responses=[make_response(1, "a", 1, html=html)],
        manifest_entries=[
            {"entry_id": i, "manifest": "m", "entry_json": text}
            for i, text in enumerate(entries)
        ],
    )
    keys = collect_sorted_rows(
        profile_payload_keys(inputs.read("match_responses")), "blob_index", "top_keys"
    )
    assert keys == list(enumerate(["a,b"] * 4 + ["ñ" * 60_000, None]))
    entries = collect_sorted_rows(
        normalize_manifest(inputs.read("manifest_entries")), "slug", "url", "is_valid"
    )
    assert entries == [("s", "u", True)] * 4 + [("u", "u", True)] * 4
