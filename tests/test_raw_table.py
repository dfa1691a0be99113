"""Tests for raw table ID assignment, file layout and weekly ingestion of the response log."""

import re
from datetime import date
from pathlib import Path
from unittest.mock import patch
from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    append_input_file,
    at_hour,
    make_document,
    make_raw_row,
    make_response,
)
from tests.compare import formatted_plan, collect_sorted_rows
from tests.faults import (
    Stop,
    stopped_after_commit,
    stopped_before_commit,
    unreadable_rows,
)
from whistlebook.operators.generic.sequences import fill_missing_ids
from whistlebook.operators.generic.skew import BROADCAST_LIMIT
from whistlebook.plans import raw_table
from whistlebook.plans.raw_table import RawTable
from whistlebook.plans.reconciled import publish_reconciled
from whistlebook.plans.warehouse import Warehouse
from whistlebook.plans.weekly_landing import land_by_week
from whistlebook.queries import jobs
from whistlebook.sources.scratch import materialize
from whistlebook.sources.tables import Transaction
from whistlebook.streaming.landing import RawLandingJob

DAY, WEEK, YEAR = 24, 7 * 24, 365 * 24


@pytest.fixture
def raw(spark, tmp_path):
    return RawTable(spark, tmp_path / "raw")


@pytest.fixture
def batch(make_inputs):
    return lambda *responses: make_inputs(match_responses=responses).read(
        "match_responses"
    )


def get_ids_by_key(raw):
    return dict(collect_sorted_rows(raw.read(), "partido_natural_key", "id"))


def test_new_ids_are_unique_nearly_dense_and_independent_of_partitioning(spark):
    def assign_ids(n_partitions):
        df = spark.range(0, 100_000, 1, n_partitions).selectExpr(
            "id AS key", "IF(id % 10 = 0, id, NULL) AS id"
        )
        return collect_sorted_rows(fill_missing_ids(df, "id", ["key"], taken=df))

    actual = assign_ids(1)
    assert actual == assign_ids(7)
    assert len({row_id for _, row_id in actual}) == 100_000
    assert all(
        row_id == key if key % 10 == 0 else 99_990 < row_id < 400_000
        for key, row_id in actual
    )


@pytest.mark.parametrize("limit", ["0", "1000000"])
def test_ids_are_stable_across_updates_replays_and_failures(
    raw, make_inputs, batch, configure, limit
):
    configure({BROADCAST_LIMIT: limit})
    initial_rows = [
        make_raw_row("old", id=7),
        make_raw_row("mirrored", id=2**40, fuente="espejo.example"),
        make_raw_row("bare", id=None),
    ]
    raw.load(make_inputs(raw_partido=initial_rows).read("raw_partido"))
    first_batch = batch(
        make_response(1, "old", 1, make_document()),
        *[make_response(2, "failed", 1)] * 2,
        make_response(3, "new", 1, make_document()),
    )
    for inject_failure in (stopped_before_commit, stopped_after_commit):
        with inject_failure(), pytest.raises(Stop):
            raw.upsert(first_batch)
    ids_before = get_ids_by_key(raw)
    assert ids_before["old"] == 7 and 2**40 < ids_before["bare"] < min(
        ids_before["failed"], ids_before["new"]
    )

    raw.upsert(
        first_batch.union(
            batch(
                make_response(4, "failed", 2, make_document()),
                make_response(5, "later", 2),
            )
        )
    )
    ids_after = get_ids_by_key(raw)
    assert ids_after.pop("later") > max(ids_before.values())
    assert ids_after == ids_before and len(set(ids_after.values())) == 5


def test_streamed_table_can_be_reconciled(spark, make_inputs, tmp_path):
    pages = {
        "a": make_document(),
        "a by hand": make_document(),
        "b": make_document(2, 1),
        "c": make_document(3, 1, "Ref Bis"),
    }
    inputs = make_inputs(
        match_responses=[
            make_response(seq, key, seq, pages[key]) for seq, key in enumerate(pages)
        ]
    )
    raw_df = RawLandingJob(spark, tmp_path / "raw").catch_up(
        inputs.stream("match_responses")
    )
    ranking = publish_reconciled(
        raw_df, Warehouse(spark, tmp_path / "warehouse", f"test_{uuid4().hex}_")
    )
    counts = collect_sorted_rows(
        ranking, "nombre_canonico", "partidos_before", "partidos_dirigidos"
    )
    assert counts == [("Ref A", 3, 2), ("Ref Bis", 1, 1)]


def test_ingested_rows_are_assigned_to_existing_match_groups(spark, make_inputs):
    input_dir = make_inputs(
        raw_partido=[
            make_raw_row("stored", make_document(id=1), id=10),
            make_raw_row("moved", make_document(id=1), id=5),
        ],
        match_responses=[
            make_response(1, "by hand", 1, make_document(3, 4, id=1)),
            make_response(2, "moved", 1, make_document(2, 1, id=2)),
            make_response(3, "failed", 1),
        ],
    ).folder
    columns = (
        "partido_natural_key",
        "id",
        "is_new",
        "group_id",
        "group_size",
        "group_key",
    )
    manual_row, failed_row, *existing_rows = collect_sorted_rows(
        jobs.land_and_identify(spark, input_dir), *columns
    )
    assert existing_rows == [
        ("moved", 5, False, 5, 1, "moved"),
        ("stored", 10, False, 10, 2, "by hand"),
    ]
    assert (manual_row[2:], failed_row[2:]) == (
        (True, 10, 2, "by hand"),
        (True, failed_row[1], 1, "failed"),
    )


def test_weekly_batches_do_not_rewrite_old_season_files_even_after_backfill(
    raw, make_inputs, batch
):
    def make_match_at(hours):
        return make_document(date=at_hour(hours).isoformat())

    hour_offsets = [-YEAR * (n % 4) for n in range(200)]
    initial_rows = [
        make_raw_row(f"match-{n}", make_match_at(hours), fetched_at=at_hour(hours))
        for n, hours in enumerate(hour_offsets)
    ]
    raw.load(make_inputs(raw_partido=initial_rows).read("raw_partido"))

    recent_keys = [f"match-{n}" for n in range(0, 200, 4)]
    for week in range(1, 7):
        recent_keys = recent_keys[-10:] + [f"week-{week}-{n}" for n in range(5)]
        pages = dict.fromkeys(recent_keys, make_match_at(week * WEEK)) | {
            f"old-{week}-{n}": make_match_at(-YEAR) for n in range(20)
        }
        responses = (
            make_response(100 * week + n, key, week * WEEK, pages[key])
            for n, key in enumerate(pages)
        )
        assert raw.upsert(batch(*responses)).n_rows <= (40 if week == 1 else 5)

    written_partitions = Path(raw.tables.folder).glob(
        "raw_partido/_version=[!1]/fetch_month=*"
    )
    assert {path.name.removesuffix("-backfilled") for path in written_partitions} == {
        "fetch_month=2026-03",
        "fetch_month=2026-04",
    }
    assert raw.read().count() == len(set(get_ids_by_key(raw).values())) == 350


def test_large_batch_is_written_sorted_so_backfill_rewrites_few_files(
    raw, batch, configure
):
    configure({"spark.sql.files.maxRecordsPerFile": "10"})
    keys = [f"cup-{cup}-match-{match}" for match in range(10) for cup in range(8)]
    with patch.object(raw_table, "_UNORDERED_ROWS", 50):
        raw.upsert(
            batch(
                *(
                    make_response(seq, key, 1, make_document())
                    for seq, key in enumerate(keys)
                )
            )
        )
    rewrite_stats = raw.upsert(
        batch(
            *(
                make_response(100 + match, f"cup-3-match-{match}", YEAR)
                for match in range(9)
            )
        )
    )
    assert (rewrite_stats.n_files, rewrite_stats.n_rows) == (1, 1)


@pytest.mark.parametrize("n_stored", [100, 400])
def test_rewrite_cost_of_scattered_refetches_is_independent_of_table_size(
    spark, make_inputs, batch, tmp_path, n_stored
):
    with patch.object(raw_table, "_ROWS_PER_FILE", 10):
        raw = RawTable(spark, tmp_path / "raw")
    raw.load(
        make_inputs(
            raw_partido=[make_raw_row(f"match-{n:03}") for n in range(n_stored)]
        ).read("raw_partido")
    )
    rewrite_stats = raw.upsert(
        batch(
            *(
                make_response(n, f"match-{n:03}", YEAR)
                for n in range(0, n_stored, n_stored // 4)
            )
        )
    )
    assert (rewrite_stats.n_files, rewrite_stats.n_rows) == (4, 36)
    assert raw.read().count() == n_stored


def test_upsert_reads_only_parquet_footers_of_other_seasons(raw, make_inputs, batch):
    initial_rows = [
        make_raw_row("2023-final", id=900, fetched_at=at_hour(-3 * YEAR)),
        make_raw_row("2026-final", id=1),
    ]
    raw.load(make_inputs(raw_partido=initial_rows).read("raw_partido"))
    (old_season_file,) = Path(raw.tables.folder).glob(
        "raw_partido/*/fetch_month=2023-*/*.parquet"
    )
    with unreadable_rows(old_season_file):
        raw.upsert(
            batch(
                make_response(1, "2026-final", 1, make_document()),
                make_response(2, "2026-replay", 1, make_document()),
            )
        )
        with pytest.raises(Exception, match="FAILED_READ_FILE"):
            get_ids_by_key(raw)
    ids_by_key = get_ids_by_key(raw)
    assert ids_by_key.pop("2026-replay") > 900
    assert ids_by_key == {"2023-final": 900, "2026-final": 1}


def test_max_id_survives_compaction_and_empty_batches_and_is_recomputed_if_missing(
    raw, make_inputs, batch
):
    raw.load(
        make_inputs(
            raw_partido=[make_raw_row("a", id=2**31 - 1), make_raw_row("b", id=3)]
        ).read("raw_partido")
    )
    raw.upsert(batch(make_response(1, "b", 1)))
    raw.upsert(batch())
    raw.compact()
    raw.upsert(batch(make_response(2, "c", 1)))
    with raw.tables.change() as txn:
        txn.counters.clear()
    raw.upsert(batch(make_response(3, "d", 1)))
    ids_by_key = get_ids_by_key(raw)
    assert (
        ids_by_key["b"] == 3
        and 2**31 - 1 == ids_by_key["a"] < ids_by_key["c"] < ids_by_key["d"]
    )


def test_upsert_matches_key_with_invalid_utf8(raw, batch):
    # Synthetic key with an invalid UTF-8 byte. Materialize it so Spark does not treat the key as a constant.
    invalid_key = F.lit(b"match-\xff").cast("string")
    for seq in (1, 2):
        raw.upsert(
            materialize(
                batch(make_response(seq, "any", seq)).withColumn("slug", invalid_key),
                "responses",
            )
        )
    assert collect_sorted_rows(raw.read(), "seq") == [(2,)]


def test_interrupted_ingestion_resumes_and_late_response_updates_only_its_audit_entry(
    raw, make_inputs
):
    inputs = make_inputs(
        raw_partido=[make_raw_row("a", make_document(), fetched_at=at_hour(DAY))],
        match_responses=[
            make_response(1, "a", DAY - 1),
            make_response(2, "b", 1),
            make_response(3, "a", DAY),
            make_response(4, "c", DAY),
        ],
    )
    raw.load(inputs.read("raw_partido"))
    for inject_failure in (stopped_after_commit, stopped_before_commit):
        with inject_failure(), pytest.raises(Stop):
            land_by_week(raw, inputs.read("match_responses"))
    land_by_week(raw, inputs.read("match_responses"))
    version = raw.version()
    land_by_week(raw, inputs.read("match_responses"))
    assert raw.version() == version

    append_input_file(
        inputs.folder,
        "match_responses",
        [make_response(5, "a", 2 * DAY, make_document())],
    )
    audit = land_by_week(raw, inputs.read("match_responses"))
    first_week = date(2026, 2, 23)
    second_week = date(2026, 3, 2)
    assert collect_sorted_rows(
        audit.keys, "week_start", "partido_natural_key", "seq", "effect", "has_payload"
    ) == [
        (first_week, "a", 1, "ignored_late", True),
        (first_week, "b", 2, "inserted", False),
        (second_week, "a", 5, "replaced", True),
        (second_week, "c", 4, "inserted", False),
    ]
    assert collect_sorted_rows(audit.batches, "week_start", "files_rewritten") == [
        (first_week, 0),
        (second_week, 1),
        (second_week, 1),
    ]


def test_large_weekly_batch_does_not_broadcast_keys(raw, make_inputs, batch):
    raw.load(
        make_inputs(
            raw_partido=[make_raw_row(f"match-{n:03}") for n in range(200)]
        ).read("raw_partido")
    )
    responses = [
        make_response(n, f"match-{n:03}", DAY, make_document())
        for n in range(1, 300, 3)
    ]
    original_append, plans = Transaction.append, []

    def spy_append(txn, name, rows, *args, **kwargs):
        plans.append(formatted_plan(rows))
        original_append(txn, name, rows, *args, **kwargs)

    with patch.object(raw_table, "_UNORDERED_ROWS", 50), patch.object(
        Transaction, "append", spy_append
    ):
        audit = land_by_week(raw, batch(*responses, *responses[:5]))
    broadcasts = re.findall(r"\) BroadcastExchange\nInput.*", "".join(plans))
    assert broadcasts and not any(
        "key" in columns or "slug" in columns for columns in broadcasts
    )
    expected_effects = [
        (n, "replaced" if n < 200 else "inserted") for n in range(1, 300, 3)
    ]
    assert collect_sorted_rows(audit.keys, "seq", "effect") == expected_effects
    assert collect_sorted_rows(audit.batches, "rows_rewritten") == [(133,)]
    expected_rows = [
        (f"match-{n:03}", n if n % 3 == 1 else None)
        for n in range(300)
        if n < 200 or n % 3 == 1
    ]
    assert (
        collect_sorted_rows(raw.read(), "partido_natural_key", "seq") == expected_rows
    )
