"""Tests that streaming jobs match the batch result regardless of input order, batching or interruptions."""

from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    append_input_file,
    at_hour,
    make_document,
    make_event,
    make_response,
    make_results_page,
)
from tests.compare import (
    assert_same_rows,
    collect_sorted_rows,
    count_scanned_rows,
    run_reference_query,
)
from tests.faults import stopped_before_commit
from whistlebook.sources.inputs import InputTables
from whistlebook.streaming.crawl import CaptureDelayJob, FetchHealthJob
from whistlebook.streaming.landing import RawLandingJob
from whistlebook.streaming.matches import (
    NewIncidentsJob,
    RefereeTotalsJob,
    StatusChangesJob,
)

JOBS = {
    "stream_raw_upsert": RawLandingJob,
    "stream_referee_totals": RefereeTotalsJob,
    "stream_new_incidents": NewIncidentsJob,
    "stream_status_changes": StatusChangesJob,
    "stream_fetch_health": FetchHealthJob,
    "stream_capture_delay": CaptureDelayJob,
}

YELLOW = make_event(10, 1, id=1)
RED = make_event(12, 2, id=2)
OVERTURN = make_event(19, id=3, decision="cancelled")
HOURS_PER_DAY = 24

EARLY_INPUTS = {
    "match_responses": [
        make_response(1, "a", 1, make_document(status="PreMatch")),
        make_response(2, "a", 5, make_document(events=[YELLOW, RED])),
        make_response(
            3, "a", 7, make_document(events=[YELLOW, RED, RED, make_event(10, id=None)])
        ),
        make_response(
            4,
            "b",
            5,
            make_document(referee="Ref B", events=[make_event(2, 1, id=4), OVERTURN]),
        ),
        make_response(5, "c", 5, make_document(referee="Ref C")),
        make_response(6, "d", 20 * HOURS_PER_DAY, make_document(referee=None)),
    ],
    "result_pages": [
        make_results_page(
            1,
            {"a": "FullTime", "b": "PreMatch", "never": "FullTime"},
            fetched_at=at_hour(6),
        ),
        make_results_page(2, {"d": "FullTime"}, fetched_at=at_hour(19 * HOURS_PER_DAY)),
    ],
}

# Duplicates, a correction, a failed fetch after a successful one, and late rows that add, shift and retract results.
LATE_INPUTS = {
    "match_responses": [
        EARLY_INPUTS["match_responses"][1],
        make_response(7, "a", 4, make_document(events=[YELLOW])),
        make_response(8, "a", 6, make_document(status="Postponed")),
        *[make_response(9, "b", 5, make_document(events=[YELLOW, OVERTURN]))] * 2,
        make_response(10, "c", 8),
        make_response(11, "c", 1, make_document(), http_status=503),
        make_response(12, "e", 1, {}, html="<p>vacío</p>"),
    ],
    "result_pages": [
        make_results_page(
            1,
            {"a": "FullTime", "b": "FullTime", "d": "FullTime"},
            fetched_at=at_hour(3.5),
        )
    ],
}


def test_streaming_upsert_replaces_rows_in_fresh_session(spark, make_inputs, tmp_path):
    fresh_session = spark.newSession()
    input_dir = make_inputs().folder
    for seq in (1, 2):
        append_input_file(
            input_dir,
            "match_responses",
            [make_response(seq, "a", seq, make_document())],
        )
        job = RawLandingJob(fresh_session, tmp_path)
        assert job.start(
            InputTables(fresh_session, input_dir).stream("match_responses")
        ).awaitTermination(180)
    assert collect_sorted_rows(job.result(), "partido_natural_key", "seq") == [("a", 2)]


def test_uncommitted_micro_batch_is_replayed_on_restart(spark, make_inputs, tmp_path):
    inputs = make_inputs(**EARLY_INPUTS)
    append_input_file(inputs.folder, "match_responses", LATE_INPUTS["match_responses"])
    job = NewIncidentsJob(spark, tmp_path)
    with stopped_before_commit(), pytest.raises(StreamingQueryException, match="Stop"):
        job.catch_up(inputs.stream("match_responses", files_per_batch=1))
    assert job.result().isEmpty()
    incidents = job.catch_up(inputs.stream("match_responses", files_per_batch=1))
    assert collect_sorted_rows(incidents, "feed_event_id", "incident") == [
        (1, "card"),
        (1, "card"),
        (2, "card"),
        (3, "review"),
        (4, "penalty"),
    ]


def test_out_of_order_micro_batches_match_batch_result(spark, make_inputs, tmp_path):
    inputs = make_inputs()
    for seq in range(20):
        document = make_document(
            referee=f"Ref {seq % 4}", events=[YELLOW, RED, OVERTURN][: seq % 4]
        )
        append_input_file(
            inputs.folder,
            "match_responses",
            [make_response(seq, f"match-{seq % 7}", seq * 9 % 20, document)],
        )
    job = RefereeTotalsJob(spark, tmp_path)
    totals = job.catch_up(inputs.stream("match_responses", files_per_batch=1))
    assert job.tables.version() == 20
    assert_same_rows(
        totals.toArrow(), run_reference_query("stream_referee_totals", inputs.folder)
    )


@pytest.mark.parametrize(
    "name", ["stream_referee_totals", "stream_status_changes", "stream_capture_delay"]
)
def test_large_micro_batch_scans_history_only_for_its_keys(
    spark, make_inputs, tmp_path, name
):
    inputs = make_inputs(
        result_pages=[make_results_page(1, {"yesterday-7": "FullTime"})]
    )
    job = JOBS[name](spark, tmp_path)
    for hour, day in enumerate(["yesterday", "today", "today"]):
        responses = (
            make_response(
                3000 * hour + n, f"{day}-{n}", hour, make_document(events=[RED] * hour)
            )
            for n in range(2100)
        )
        append_input_file(inputs.folder, "match_responses", responses)
    scanned_row_counts = []
    original_revise = job.revise

    def spy_revise(df, history_filter, txn):
        if job.tables.version():
            scanned_row_counts.append(
                count_scanned_rows(
                    job.stored(list(job.schemas)[1]).filter(history_filter)
                )
            )
        original_revise(df, history_filter, txn)

    with patch.object(job, "revise", spy_revise):
        result = job.catch_up(
            *(inputs.stream(table, files_per_batch=1) for table in job.reads)
        )
    assert 2100 <= scanned_row_counts[-1] < 4200
    assert_same_rows(result.toArrow(), run_reference_query(name, inputs.folder))
