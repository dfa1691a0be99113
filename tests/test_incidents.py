"""Tests for per-match incident analysis: penalty origins, effective cards, foul attribution and recipients."""

from tests.builders import make_document, make_event, surrogate_key_of, make_raw_row
from tests.compare import collect_sorted_rows
from whistlebook.operators.analysis import referees

LINEUPS = {
    "home": {
        "starts": ["Ana Gil", "Gil", "", None],
        "subs": ["Ana Gil", "Bea"],
        "staff": ["Míster"],
    },
    "away": {"starts": ["Mariana Gil"], "subs": None},
}


def test_own_goal_is_credited_to_opponent(make_payloads):
    payloads = make_payloads(
        make_raw_row(
            "won",
            make_document(
                events=[
                    make_event(3, 2),
                    make_event(2, 1),
                    make_event(1, 2),
                    make_event(1, 9),
                ]
            ),
        ),
        make_raw_row("drawn", make_document(2, 1, season=None)),
        make_raw_row("unplayed", make_document(status="PreMatch")),
        make_raw_row("against itself", make_document(1, 1)),
    )
    assert set(
        collect_sorted_rows(referees.referee_team_record(payloads).drop("arbitro_id"))
    ) == {
        (surrogate_key_of(1), 2, 1, 1, 0, 0, 1, 0),
        (surrogate_key_of(2), 2, 0, 1, 1, 0, 0, 1),
    }
