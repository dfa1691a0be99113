"""Tests for parsing match documents into typed columns. The malformed documents are synthetic."""

from datetime import UTC, datetime

import pytest

from tests.builders import (
    make_comment,
    make_document,
    make_event,
    payload,
    make_raw_row,
)
from tests.compare import collect_sorted_rows
from whistlebook.operators.warehouse import staging


def test_stages_only_payloads_from_selected_source(make_inputs):
    rows = [
        make_raw_row("a", make_document()),
        make_raw_row("a", make_document(week=2), fuente="o'mirror"),
        make_raw_row("b"),
    ]
    raw_df = make_inputs(raw_partido=rows).read("raw_partido")
    assert collect_sorted_rows(
        staging.stage_matches(staging.scan_raw(raw_df)),
        "partido_natural_key",
        "jornada",
    ) == [("a", 1)]
    assert collect_sorted_rows(
        staging.stage_matches(staging.scan_raw(raw_df, "o'mirror")), "jornada"
    ) == [(2,)]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_unparseable_value_does_not_affect_other_fields(make_payloads, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    documents = {
        "1 quoted": make_document(week="7", id="9007199254740993"),
        "2 junk": make_document(week="aplazada", id=1),
        "3 too large": make_document(week=40_000, id=10**30),
        "4 fraction": make_document(week=1.5, id=True),
        "5 no object": make_document(gameweek=3, id=[1]),
        "6 no array": make_document(persons_role={"role": 5}, id=2),
    }
    staged_df = staging.stage_matches(
        make_payloads(*(make_raw_row(key, data) for key, data in documents.items()))
    )
    columns = (
        "partido_natural_key",
        "jornada",
        "feed_match_id",
        "arbitro_principal_nombre",
        "equipo_local_nombre",
    )
    assert collect_sorted_rows(staged_df, *columns) == [
        ("1 quoted", 7, 9007199254740993, "Ref A", "FC Norte"),
        ("2 junk", None, 1, "Ref A", "FC Norte"),
        ("3 too large", None, None, "Ref A", "FC Norte"),
        ("4 fraction", None, None, "Ref A", "FC Norte"),
        ("5 no object", None, None, "Ref A", "FC Norte"),
        ("6 no array", 1, 2, None, "FC Norte"),
    ]


def test_payload_without_valid_document_yields_null_row(make_payloads):
    valid_json = payload(make_document(events=[make_event(10)]))
    invalid_payloads = [
        valid_json[:-1],
        valid_json[: len(valid_json) // 2],
        f"{valid_json} x",
        f"{valid_json},{valid_json}",
        valid_json.replace('"', "'"),
    ]
    invalid_payloads += [
        f"[{valid_json}]",
        "",
        "null",
        "7",
        '{"other_json_scripts": [1]}',
        payload([]),
        payload(""),
    ]
    payloads = make_payloads(
        *(
            make_raw_row(str(i), payload_json=text)
            for i, text in enumerate(invalid_payloads)
        )
    )
    staged_df = staging.stage_matches(payloads).drop(
        "partido_natural_key", "fetched_at"
    )
    assert collect_sorted_rows(staged_df) == [(None,) * len(staged_df.columns)] * len(
        invalid_payloads
    )
    assert staging.stage_events(payloads).isEmpty()


def test_kickoff_timestamp_requires_time_zone(make_payloads):
    kickoff = datetime(2025, 8, 15, 19, tzinfo=UTC)
    expected_timestamps = {
        "2025-08-15T19:00:00Z": kickoff,
        "2025-08-15T21:00:00.000+02:00": kickoff,
        "2025-08-15T14:00-05:00": kickoff,
        "2025-08-15T19:00:00": None,
        "2025-02-30T19:00:00Z": None,
        "2025": None,
        "por fijar": None,
    }
    staged_df = staging.stage_matches(
        make_payloads(
            *(
                make_raw_row(text, make_document(date=text))
                for text in expected_timestamps
            )
        )
    )
    assert (
        dict(collect_sorted_rows(staged_df, "partido_natural_key", "fecha"))
        == expected_timestamps
    )


def test_pivot_officials_selects_max_name_per_role(make_payloads):
    names_and_roles = [
        ("Zuri", 5),
        ("Álvaro", "5"),
        (None, 5),
        ("Línea", 6),
        ("Vera", 9),
    ]
    officials = [
        None,
        *(
            {"person": {"name": name}, "role": {"id": role}}
            for name, role in names_and_roles
        ),
    ]
    payloads = make_payloads(
        make_raw_row("a", make_document(persons_role=officials)),
        make_raw_row("b", make_document(persons_role=[])),
    )
    assert collect_sorted_rows(staging.pivot_officials(payloads)) == [
        ("a", "Álvaro", "Vera"),
        ("b", None, None),
    ]


def test_preserves_position_of_every_feed_element(make_payloads):
    card = make_event(10, "1", "Íñigo", "12")
    events = [
        card,
        card,
        None,
        5,
        [card],
        make_event(11, clock="90+7"),
        make_event(12, minute="?", clock="+", lineup="x"),
    ]
    payloads = make_payloads(
        make_raw_row(
            "a",
            make_document(events=events, comments=[make_comment(6, "ñ" * 20_000), "x"]),
        ),
        make_raw_row("b", {"events": card, "data": {"comments": "none"}}),
        make_raw_row("c", {"events": None, "data": None}),
    )
    columns = ("event_pos", "kind_id", "equipo_feed_id", "jugador_nombre", "minuto")
    assert collect_sorted_rows(staging.stage_events(payloads), *columns) == [
        (0, 10, 1, "Íñigo", 12),
        (1, 10, 1, "Íñigo", 12),
        (2, None, None, None, None),
        (3, None, None, None, None),
        (4, None, None, None, None),
        (5, 11, None, None, 90),
        (6, 12, None, None, None),
    ]
    assert collect_sorted_rows(
        staging.stage_comments(payloads), "comment_pos", "content"
    ) == [(0, "ñ" * 20_000), (1, None)]


@pytest.mark.parametrize("sibling", ["null", '"junk"'])
def test_valid_edge_case_documents_parse_identically_with_or_without_malformed_element(
    make_payloads, sibling
):
    def make_payload_json(minute="12", content="short", other_script="1"):
        card_template = '{"match_event_kind": {"id": 10}, "minute": %s}'
        comments = f'{{"comments": [{{"content": "{content}"}}]}}'
        feeds = f'"events": [{card_template % minute}, {sibling}, {card_template % 30}], "data": {comments}'
        return f'{{"other_json_scripts": [{other_script}], "next_data": {{"props": {{"pageProps": {{{feeds}}}}}}}}}'

    long_number = "7" * 1100
    long_comment_length = 20_100_000
    documents = {
        "long number": (make_payload_json(minute=long_number), None),
        "fraction": (make_payload_json(minute="12.0"), None),
        "long number elsewhere": (make_payload_json(other_script=long_number), 12),
        "deep nesting elsewhere": (
            make_payload_json(other_script="[" * 1100 + "]" * 1100),
            12,
        ),
        "repeated key elsewhere": (
            make_payload_json(other_script='{"a": 1, "a": 2}'),
            12,
        ),
        "long comment": (make_payload_json(content="x" * long_comment_length), 12),
    }
    payloads = make_payloads(
        *(make_raw_row(key, payload_json=body) for key, (body, _) in documents.items())
    )
    assert collect_sorted_rows(
        staging.stage_events(payloads),
        "partido_natural_key",
        "event_pos",
        "kind_id",
        "minuto",
    ) == [
        (key, *row)
        for key in sorted(documents)
        for row in [(0, 10, documents[key][1]), (1, None, None), (2, 10, 30)]
    ]
    assert collect_sorted_rows(
        staging.stage_comments(payloads).selectExpr("length(content)")
    ) == [(5,)] * 5 + [(long_comment_length,)]
