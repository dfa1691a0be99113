"""Tests for event version history across repeated fetches of a page."""

from tests.builders import at_hour, make_document, make_event, make_response
from tests.compare import collect_sorted_rows
from whistlebook.operators.pages.history import event_version_history


def test_version_history_tracks_updated_deleted_and_reinserted_events(make_inputs):
    card = make_event(10, minute=5, id=1)
    corrected_card = make_event(10, minute=6, id=1)
    goal = make_event(1, id=2)
    responses = [
        make_response(
            1,
            "a",
            1,
            make_document(
                events=[make_event(10, id=None), card, corrected_card, None, goal]
            ),
        ),
        *[make_response(2, "a", 2, make_document(events=[goal, card]))] * 2,
        make_response(3, "a", 3),
        make_response(4, "a", 4, make_document(status="SecondHalf")),
        make_response(5, "a", 4, make_document() | {"events": None}),
        make_response(7, "a", 5, make_document(events=[])),
        make_response(6, "a", 5, make_document(events=[corrected_card, goal])),
        make_response(8, "a", 6, make_document(events=[goal])),
        make_response(9, "b", 0, make_document(events=[goal])),
    ]
    versions_df = event_version_history(
        make_inputs(match_responses=responses).read("match_responses")
    )
    assert collect_sorted_rows(
        versions_df, "feed_event_id", "version_no", "minuto", "valid_from", "valid_to"
    ) == [
        (1, 1, 5, at_hour(1), at_hour(5)),
        (1, 2, 6, at_hour(5), at_hour(5)),
        (2, 1, None, at_hour(0), None),
        (2, 1, None, at_hour(1), at_hour(5)),
        (2, 2, None, at_hour(6), None),
    ]


def test_version_numbers_are_sequential_for_heavily_polled_page(make_inputs, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    responses = [
        make_response(
            n, "final", n, make_document(events=[make_event(10, minute=n // 3, id=1)])
        )
        for n in range(900)
    ]
    versions_df = event_version_history(
        make_inputs(match_responses=responses).read("match_responses")
    )
    assert collect_sorted_rows(versions_df, "version_no", "minuto", "valid_from") == [
        (n + 1, n, at_hour(3 * n)) for n in range(300)
    ]
