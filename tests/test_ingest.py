"""Tests for ingesting responses into the raw table."""

import random
from unittest.mock import patch

import pytest

from tests.builders import (
    at_hour,
    make_document,
    page,
    make_raw_row,
    make_response,
    make_results_page,
)
from tests.compare import collect_sorted_rows
from tests.faults import Stop, stopped_before_commit
from whistlebook.codes import MATCH_URL_PREFIX
from whistlebook.operators.pages.extraction import export_files, raw_records
from whistlebook.plans.dry_run import dry_run
from whistlebook.plans.ingest import EmptyWorkListError, MatchSelection, ingest
from whistlebook.plans.raw_table import RawTable, compute_fingerprints
from whistlebook.sources.exports import EXPORT_FORMATS, read_page_export

EXISTING_ROWS = [
    make_raw_row(key, make_document(), fetched_at=at_hour(5))
    for key in ("erased", "late", "tied", "untouched")
]
EXISTING_ROWS += [make_raw_row("erased", make_document(), fuente="espejo.example")]
RESPONSES = [
    make_response(1, "erased", 6, make_document()),
    make_response(2, "erased", 7),
    make_response(3, "late", 4, make_document()),
    make_response(4, "tied", 5),
    *[make_response(5, "tied", 5, make_document())] * 3,
    make_response(7, "new", 1, make_document()),
    make_response(6, "new", 2, make_document()),
]
EXPECTED_MERGED_ROWS = [
    ("espejo.example", "erased", None),
    ("liga.example", "erased", 2),
    ("liga.example", "late", None),
    ("liga.example", "new", 6),
    ("liga.example", "tied", 5),
    ("liga.example", "untouched", None),
]


@pytest.fixture
def raw(spark, tmp_path):
    return RawTable(spark, tmp_path / "raw")


def collect_upserted_rows(raw):
    return collect_sorted_rows(raw.read(), "fuente", "partido_natural_key", "seq")


@pytest.mark.parametrize("seed", [1, 2])
def test_upsert_is_order_independent_and_idempotent(raw, make_inputs, seed):
    shuffled = random.Random(seed).sample(RESPONSES, len(RESPONSES))
    raw.load(make_inputs(raw_partido=EXISTING_ROWS).read("raw_partido"))
    for batch in (shuffled[:4], shuffled[4:], shuffled[:6]):
        raw.upsert(make_inputs(match_responses=batch).read("match_responses"))
    assert collect_upserted_rows(raw) == EXPECTED_MERGED_ROWS
    failed_fetch_df = compute_fingerprints(raw.read().filter("seq = 2"))
    assert collect_sorted_rows(
        failed_fetch_df, "http_status", "has_payload", "error"
    ) == [(None, False, "timed out")]


def test_interrupted_upsert_leaves_table_unchanged_and_can_be_retried(raw, make_inputs):
    inputs = make_inputs(raw_partido=EXISTING_ROWS, match_responses=RESPONSES)
    raw.load(inputs.read("raw_partido"))
    initial_rows = collect_upserted_rows(raw)
    with stopped_before_commit(), pytest.raises(Stop):
        raw.upsert(inputs.read("match_responses"))
    assert collect_upserted_rows(raw) == initial_rows
    raw.upsert(inputs.read("match_responses"))
    assert collect_upserted_rows(raw) == EXPECTED_MERGED_ROWS


def test_ingest_keys_selected_matches_by_work_list_slug(raw, make_inputs, findings):
    inputs = make_inputs(
        result_pages=[
            make_results_page(
                1, {"a": "FullTime", "b": "FullTime", "c": "FullTime", "d": "PreMatch"}
            )
        ],
        match_responses=[
            make_response(1, "a", 1, make_document()),
            make_response(2, "by-hand", 2, make_document(), url=f"{MATCH_URL_PREFIX}a"),
            make_response(3, "b", 1),
            make_response(4, "d", 1, make_document()),
        ],
    )
    ingest(inputs, raw, findings, MatchSelection(rounds=[1], only_played=True))
    assert collect_upserted_rows(raw) == [
        ("liga.example", "a", 2),
        ("liga.example", "b", 3),
    ]
    assert collect_sorted_rows(findings.read("missing_responses"), "slug") == [("c",)]
    with pytest.raises(EmptyWorkListError):
        ingest(inputs, raw, findings, MatchSelection(rounds=[2]))


def test_invalid_entry_rejects_entire_manifest(raw, make_inputs, findings):
    def make_entry_json(slug, url_slug):
        return f'{{"slug": "{slug}", "url": "{MATCH_URL_PREFIX}{url_slug}"}}'

    entries = [
        ("good", make_entry_json("x", "a")),
        ("good", make_entry_json("x", "b")),
        ("good", make_entry_json("y", "a")),
    ]
    entries += [("bad", make_entry_json("z", "a")), ("bad", "{}")]
    manifest_rows = [
        {"entry_id": n, "manifest": name, "entry_json": text}
        for n, (name, text) in enumerate(entries)
    ]
    inputs = make_inputs(
        manifest_entries=manifest_rows,
        match_responses=[
            make_response(1, "a", 1, make_document()),
            make_response(2, "b", 2, make_document()),
        ],
    )
    ingest(inputs, raw, findings)
    assert collect_upserted_rows(raw) == [
        ("liga.example", "x", 2),
        ("liga.example", "y", 1),
    ]
    assert collect_sorted_rows(findings.read("rejected_manifests")) == [
        ("bad", 4, "{}")
    ]


@pytest.mark.parametrize("file_format", EXPORT_FORMATS)
def test_dry_run_exports_latest_page_and_payload_per_file_name(
    spark, make_inputs, tmp_path, file_format
):
    responses = [
        make_response(1, "https://a.example/x y/", 1, {"n": "ñ"}),
        make_response(2, "https a example x+y", 2, {}, http_status=500, html=""),
        make_response(3, "https a example x+y", 3),
        make_response(4, "é" + "a" * 149 + " b", 1, {}, http_status=404),
    ]
    dry_run(
        make_inputs(match_responses=responses).read("match_responses"),
        tmp_path,
        file_format,
    )
    assert collect_sorted_rows(
        read_page_export(spark, tmp_path), "seq", "file_name", "kind", "content"
    ) == [
        (
            1,
            "https-a-example-x-y",
            "json",
            '{"next_data":{"props": {"pageProps": {"n": "\\u00f1"}}}}',
        ),
        (2, "https-a-example-x-y", "html", ""),
        (4, "a" * 149 + "-", "html", page({})),
    ]


def test_dry_run_parses_older_pages_only_for_file_names_missing_json(
    spark, make_inputs, tmp_path
):
    def make_poll_responses(slug, first_seq, n_with_json, n_without_json):
        pages = [page({"poll": n}) for n in range(n_with_json)] + [
            "<p>vacío</p>"
        ] * n_without_json
        return [
            make_response(first_seq + n, slug, n, {}, html=html)
            for n, html in enumerate(pages)
        ]

    rows = (
        make_poll_responses("final", 0, 50, 0) * 2
        + make_poll_responses("cut", 100, 20, 1)
        + make_poll_responses("ancient", 1000, 2, 600)
    )
    rows += make_poll_responses("bare", 2000, 0, 1) + [
        make_response(3000, "final", 99, {}, http_status=503)
    ]
    responses_df = make_inputs(match_responses=rows).read("match_responses")
    extracted_seqs = []

    def spy_on_raw_records(pages_df, *args):
        extracted_seqs.extend(seq for (seq,) in collect_sorted_rows(pages_df, "seq"))
        return raw_records(pages_df, *args)

    with patch("whistlebook.plans.dry_run.raw_records", spy_on_raw_records):
        dry_run(responses_df, tmp_path)
    assert sorted(extracted_seqs) == [49, 118, 119, 120, *range(1000, 1602), 2000, 3000]
    exported_df = read_page_export(spark, tmp_path)
    assert collect_sorted_rows(exported_df) == collect_sorted_rows(
        export_files(raw_records(responses_df)), *exported_df.columns
    )
