"""Tests that rerunning a scheduled job recovers from a failure at any step."""

from functools import partial
from uuid import uuid4

import pytest

from tests.builders import (
    at_hour,
    make_document,
    make_event,
    make_response,
    make_results_page,
)
from tests.compare import collect_sorted_rows
from tests.faults import Stop, stopped_after_commit, stopped_before_commit, stopped_in
from whistlebook.plans.refresh import backfill, weekly_refresh
from whistlebook.plans.warehouse import Warehouse

CALENDAR = [(1, "2026-01-01T00:00:00Z"), (2, "2026-03-01T00:00:00Z")]

# Listed in execution order, so each run fails one step later than the previous one.
FAILURE_POINTS = [
    ("findings", stopped_after_commit),
    ("bronze", stopped_before_commit),
    ("bronze", stopped_after_commit),
    ("silver", stopped_before_commit),
    ("silver", stopped_after_commit),
]


@pytest.mark.parametrize(
    ("run", "ranking"),
    [
        (backfill, [("Ref A", 1, 1), ("Ref B", 1, 2)]),
        (partial(weekly_refresh, as_of=at_hour(24)), [("Ref B", 1, 2)]),
    ],
    ids=["backfill", "weekly"],
)
def test_rerun_after_failure_at_each_step_causes_no_data_loss_or_duplicates(
    spark, make_inputs, tmp_path, run, ranking
):
    inputs = make_inputs(
        result_pages=[
            make_results_page(1, {"a": "FullTime"}, CALENDAR),
            make_results_page(2, dict.fromkeys("bc", "FullTime")),
        ],
        match_responses=[
            make_response(
                1, "a", 1, make_document(events=[make_event(10, 1, "Uno", 5)])
            ),
            make_response(
                2,
                "b",
                1,
                make_document(
                    2,
                    1,
                    "Ref B",
                    week=2,
                    events=[make_event(10, n, "Dos", 5) for n in (1, 2)],
                ),
            ),
        ],
    )
    open_warehouse = partial(Warehouse, spark, tmp_path, f"test_{uuid4().hex}_")
    for store_name, inject_failure in FAILURE_POINTS:
        with stopped_in(store_name, inject_failure), pytest.raises(Stop):
            run(inputs, open_warehouse())

    warehouse = open_warehouse()
    assert run(inputs, warehouse).passed
    ranking_df = warehouse.relation("v_ranking_arbitro")
    assert (
        collect_sorted_rows(
            ranking_df, "nombre_canonico", "partidos_dirigidos", "total_amarillas"
        )
        == ranking
    )
    assert warehouse.raw.read().count() == len(ranking)
    assert collect_sorted_rows(
        warehouse.findings.read("missing_responses"), "slug"
    ) == [("c",)]
