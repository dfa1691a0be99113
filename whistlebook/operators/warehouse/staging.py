"""Parse the raw table's payloads into typed columns and define the three staging relations."""

from __future__ import annotations

from pyspark.sql import DataFrame

from whistlebook.codes import DEFAULT_SOURCE
from whistlebook.functions.json_faults import find_faults
from whistlebook.functions.json_fields import build_fields_query
from whistlebook.functions.sql import literal, run_sql
from whistlebook.operators.pages.extraction import PAGE_DATA_PATH
from whistlebook.operators.pages.match_document import MATCH_FIELDS, document_fields

_DOCUMENT_ROOT_PATH = f"next_data.{PAGE_DATA_PATH}"


def _build_documents_query(*field_names: str) -> str:
    return build_fields_query(
        "payloads", "payload_json", _DOCUMENT_ROOT_PATH, document_fields(*field_names)
    )


def _build_feed_elements_query(feed: str) -> str:
    return f"SELECT partido_natural_key, inline({feed}) FROM ({_build_documents_query(feed)})"


# SQL for each staging relation. Each query reads from `payloads`, the output of `scan_raw`.
STAGING_QUERIES = {
    "stg_partido": f"""
        SELECT partido_natural_key, fetched_at, {", ".join(MATCH_FIELDS)} FROM ({_build_documents_query(*MATCH_FIELDS)})
    """,
    "stg_evento": _build_feed_elements_query("events"),
    "stg_comentario": _build_feed_elements_query("comments"),
}


def build_staging_filter(source: str) -> str:
    """Build the SQL predicate for one source's payloads. Sources share keys, so mixing them double-counts matches."""
    return f"fuente = {literal(source)} AND payload_json IS NOT NULL"


def scan_raw(raw: DataFrame, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Select one source's non-null payloads. The filter is pushed down to the scan and the page HTML is not read."""
    return raw.filter(build_staging_filter(source)).select(
        "partido_natural_key", "source_url", "fetched_at", "payload_json"
    )


def parse_match_documents(payloads: DataFrame, *field_names: str) -> DataFrame:
    """Replace `payload_json` with the requested match document fields, which are null if the document is missing."""
    return run_sql(_build_documents_query(*field_names), payloads=payloads)


def stage_matches(payloads: DataFrame) -> DataFrame:
    """Return one typed row per payload, with both teams and the main and VAR referees."""
    return run_sql(STAGING_QUERIES["stg_partido"], payloads=payloads)


def stage_events(payloads: DataFrame) -> DataFrame:
    """Explode each match's typed event feed into one row per event, keeping duplicates."""
    return run_sql(STAGING_QUERIES["stg_evento"], payloads=payloads)


def stage_comments(payloads: DataFrame) -> DataFrame:
    """Explode each match's commentary into one row per comment. Identical comments are kept as separate incidents."""
    return run_sql(STAGING_QUERIES["stg_comentario"], payloads=payloads)


def feed_faults(payloads: DataFrame) -> DataFrame:
    """Return one row per payload value, element or array that staging cannot parse, with the offending value."""
    staged_fields = document_fields(*MATCH_FIELDS, "events", "comments").values()
    return find_faults(
        payloads.select("partido_natural_key", "payload_json"),
        "payload_json",
        _DOCUMENT_ROOT_PATH,
        staged_fields,
    )


def pivot_officials(payloads: DataFrame) -> DataFrame:
    """Extract the main and VAR referees from each match's list of officials."""
    referee_fields = ("arbitro_principal_nombre", "arbitro_var_nombre")
    return parse_match_documents(payloads, *referee_fields).select(
        "partido_natural_key", *referee_fields
    )
