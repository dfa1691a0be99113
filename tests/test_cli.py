"""End-to-end CLI tests, from results pages to a leaderboard."""

from uuid import uuid4

import pytest

from tests.builders import (
    append_input_file,
    make_document,
    make_event,
    make_response,
    make_results_page,
    write_inputs,
)
from tests.compare import collect_sorted_rows
from whistlebook.cli.main import main
from whistlebook.plans.warehouse import Warehouse
from whistlebook.sources.exports import read_page_export

CALENDAR = [(1, "2026-01-01T00:00:00Z"), (2, "2026-03-01T00:00:00Z")]


@pytest.fixture
def inputs(spark, tmp_path):
    return write_inputs(
        tmp_path / "inputs",
        result_pages=[
            make_results_page(1, {"a": "FullTime"}, CALENDAR),
            make_results_page(2, {"b": "FullTime", "c": None}),
        ],
        match_responses=[
            make_response(
                1, "a", 1, make_document(events=[make_event(10, 1, "Uno", 5)])
            ),
            make_response(2, "b", 1, make_document(2, 1, "Ref B", week=2)),
        ],
    )


@pytest.fixture
def run(tmp_path):
    warehouse_args = [
        "--warehouse",
        str(tmp_path / "warehouse"),
        "--prefix",
        f"cli_{uuid4().hex}_",
    ]
    return lambda *args: main([*map(str, args), *warehouse_args])


def test_backfill_then_weekly_run_then_leaderboard(
    spark, inputs, run, tmp_path, capsys
):
    assert run("leaderboard") == 1
    assert run("backfill", "--inputs", inputs) == 0

    # Add a correction whose duplicate event fails a data test, and a failed fetch outside the lookback window.
    corrected = make_document(
        2, 1, "Ref B", week=2, events=[make_event(10, 1, "Uno", 5)] * 2
    )
    append_input_file(
        inputs,
        "match_responses",
        [make_response(3, "b", 2, corrected), make_response(4, "a", 2)],
    )
    assert run("weekly", "--inputs", inputs, "--as-of", "2026-03-02") == 1
    assert "feed_event_id" in capsys.readouterr().out

    assert run("compact") == 0
    assert "_version=1" in capsys.readouterr().out
    assert run("leaderboard", "--by", "total", "--output", tmp_path / "board") == 0
    leaderboard = spark.read.parquet(str(tmp_path / "board"))
    assert collect_sorted_rows(leaderboard, "posicion", "nombre_canonico", "total") == [
        (1, "Ref B", 2),
        (2, "Ref A", 1),
    ]


def test_dry_run_and_ingest_use_discovered_manifest(spark, inputs, run, tmp_path):
    manifest = tmp_path / "manifest"
    export = tmp_path / "export"
    raw = Warehouse(spark, tmp_path / "warehouse").raw
    assert (
        run(
            "discover",
            "--inputs",
            inputs,
            "--rounds",
            2,
            "--only-played",
            "--write-manifest",
            manifest,
        )
        == 0
    )
    assert (
        run("ingest", "--inputs", inputs, "--manifest", manifest, "--dry-run", export)
        == 0
    )
    assert collect_sorted_rows(
        read_page_export(spark, export), "file_name", "kind"
    ) == [("b", "html"), ("b", "json")]
    assert raw.read().isEmpty()
    assert run("ingest", "--inputs", inputs, "--manifest", manifest) == 0
    assert collect_sorted_rows(raw.read(), "partido_natural_key") == [("b",)]
    assert run("ingest", "--inputs", inputs, "--rounds", 9) == 1


def test_methodology_quarantine_and_reextract_run_on_landed_responses(
    inputs, run, tmp_path, capsys
):
    append_input_file(
        inputs,
        "match_responses",
        [make_response(3, "c", 1, make_document(referee=None, week="aplazada"))],
    )
    assert run("land", "--inputs", inputs) == 0
    assert run("publish") == 0
    expected_outputs = {
        ("methodology",): "0.3333",
        ("quarantine",): "aplazada",
        ("reextract", "--into", tmp_path / "rebuilt"): "same|    3",
    }
    for command, expected in expected_outputs.items():
        assert run(*command) == 0
        assert expected in capsys.readouterr().out


def test_queries_and_streams_run_by_name(inputs, tmp_path, capsys):
    assert main(["query", "list_rounds", "--inputs", inputs]) == 0
    assert "2026-03-01" in capsys.readouterr().out
    assert (
        main(
            [
                "stream",
                "referee-totals",
                "--inputs",
                inputs,
                "--folder",
                str(tmp_path / "totals"),
            ]
        )
        == 0
    )
    assert "Ref A" in capsys.readouterr().out
