"""The scheduled backfill and weekly refresh pipelines, from results pages to a tested ranking.

Every step is atomic and idempotent, so an interrupted run can be recovered by rerunning it.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from whistlebook.operators.pages.discovery import DEFAULT_LOOKBACK_DAYS
from whistlebook.plans.ingest import MatchSelection, ingest
from whistlebook.plans.warehouse import DataTestReport, Warehouse
from whistlebook.sources.inputs import InputTables


def refresh(
    inputs: InputTables, warehouse: Warehouse, selection: MatchSelection
) -> DataTestReport:
    """Ingest the selected matches, rebuild the warehouse for all seasons and run the data tests."""
    ingest(inputs, warehouse.raw, warehouse.findings, selection, warehouse.source)
    warehouse.publish()
    return warehouse.run_data_tests()


def backfill(
    inputs: InputTables,
    warehouse: Warehouse,
    seasons: Sequence[str] = (),
    rounds: Sequence[int] = (),
) -> DataTestReport:
    """Run a refresh for all played matches, optionally limited to the given seasons and rounds."""
    return refresh(
        inputs,
        warehouse,
        MatchSelection(
            whole_seasons=True, seasons=seasons, rounds=rounds, only_played=True
        ),
    )


def weekly_refresh(
    inputs: InputTables,
    warehouse: Warehouse,
    as_of: datetime,
    days_back: int = DEFAULT_LOOKBACK_DAYS,
) -> DataTestReport:
    """Run a refresh for played matches in recent rounds. A lookback of over a week picks up late corrections."""
    return refresh(
        inputs,
        warehouse,
        MatchSelection(as_of=as_of, days_back=days_back, only_played=True),
    )
