"""Builders for small input tables. All pages, names and clubs that the tests build with them are fictional."""

from __future__ import annotations

import hashlib
import json
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from whistlebook.codes import DEFAULT_SOURCE, MATCH_URL_PREFIX
from whistlebook.sources.schemas import INPUT_SCHEMAS

BASE_TIME = datetime(2026, 3, 1, tzinfo=UTC)
TEAM_NAMES = {1: "FC Norte", 2: "Real Sur", 3: "Atlético Villa Norte"}

_EVENT_KINDS_BY_COLLECTION = {
    "goal": range(1, 4),
    "missedPenalty": range(4, 7),
    "booking": range(10, 13),
    "var": range(15, 22),
}
_numbers = count(1)


def at_hour(hours: float) -> datetime:
    """Return the timestamp `hours` hours after `BASE_TIME`."""
    return BASE_TIME + timedelta(hours=hours)


def surrogate_key_of(natural_key: object) -> str:
    """Return the warehouse surrogate key for a natural key."""
    return hashlib.md5(str(natural_key).encode()).hexdigest()


def make_event(kind, team=None, player=None, minute=None, **overrides) -> dict:
    collection = next(
        (name for name, kinds in _EVENT_KINDS_BY_COLLECTION.items() if kind in kinds),
        None,
    )
    return {
        "id": next(_numbers),
        "match_event_kind": {"id": kind, "collection": collection},
        "lineup": {"team": {"id": team}, "person": {"name": player}},
        "minute": minute,
        "clock": None if minute is None else str(minute),
    } | overrides


def make_comment(kind, content, period="FirstHalf", time=1) -> dict:
    return {
        "match_comment_kind": {"id": kind},
        "content": content,
        "time": time,
        "period": period,
    }


def make_document(
    home=1,
    away=2,
    referee="Ref A",
    video=None,
    season="2025",
    week=1,
    events=(),
    comments=(),
    data=None,
    **overrides,
) -> dict:
    """Build a match document. `home` and `away` each take a team id or an (id, name) tuple."""
    match = {
        "date": "2025-08-15T19:00:00Z",
        "status": "FullTime",
        "gameweek": {"week": week},
        "season": {"opta_id": season},
        "home_team": _make_team(home),
        "away_team": _make_team(away),
        "persons_role": [
            {"person": {"name": name}, "role": {"id": role}}
            for role, name in ((5, referee), (9, video))
            if name
        ],
    }
    return {
        "match": match | overrides,
        "events": list(events),
        "data": {"comments": list(comments), **(data or {})},
    }


def payload(page_data: object) -> str:
    return json.dumps({"next_data": {"props": {"pageProps": page_data}}})


def page(page_data: object) -> str:
    body = json.dumps({"props": {"pageProps": page_data}})
    return f'<html><body><script id="__NEXT_DATA__" type="application/json">{body}</script></body></html>'


def make_raw_row(key: str, page_data: object = None, **overrides) -> dict:
    return {
        "id": next(_numbers),
        "fuente": DEFAULT_SOURCE,
        "partido_natural_key": key,
        "source_url": MATCH_URL_PREFIX + key,
        "fetched_at": BASE_TIME,
        "http_status": 200,
        "payload_json": None if page_data is None else payload(page_data),
    } | overrides


def make_response(
    seq: int, slug: str, hours: float, page_data: object = None, **overrides
) -> dict:
    """Build a response row for a match page. Omit `page_data` to simulate a network failure."""
    outcome = (
        {"error": "timed out"}
        if page_data is None
        else {"http_status": 200, "html": page(page_data)}
    )
    return (
        {
            "seq": seq,
            "slug": slug,
            "url": MATCH_URL_PREFIX + slug,
            "fetched_at": at_hour(hours),
        }
        | outcome
        | overrides
    )


def make_results_page(
    week: int,
    matches: dict[str, str | None],
    calendar: list[tuple] | None = None,
    **overrides,
) -> dict:
    """Build a gameweek results page row. `matches` maps slug to status; `calendar` lists (week, date) pairs."""
    page_data = {
        "matches": [
            {"slug": slug, "status": status} for slug, status in matches.items()
        ],
        "gameweekList": calendar
        and [
            {"id": 100, "week": week_number, "date": day}
            for week_number, day in calendar
        ],
    }
    return {
        "page_seq": next(_numbers),
        "competition": "liga",
        "season": "2025-26",
        "week": week,
        "http_status": 200,
        "html": page(page_data),
        "fetched_at": BASE_TIME,
    } | overrides


def write_inputs(folder: Path, **tables) -> str:
    """Write all input tables to `folder`. Tables not given in `tables` are written empty."""
    for table in INPUT_SCHEMAS:
        append_input_file(folder, table, tables.get(table, ()))
    return str(folder)


def append_input_file(folder: Path | str, table: str, rows) -> None:
    """Append `rows` to an input table as a new Parquet file."""
    table_dir = Path(folder, f"{table}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(INPUT_SCHEMAS[table]))
    pq.write_table(
        pa.Table.from_pylist(list(rows), schema),
        table_dir / f"part-{next(_numbers):08}.parquet",
    )


def _make_team(team) -> dict | None:
    if team is None:
        return None
    team_id, name = (
        team
        if isinstance(team, tuple)
        else (team, TEAM_NAMES.get(team, f"Club {team}"))
    )
    return {"id": team_id, "name": name}
