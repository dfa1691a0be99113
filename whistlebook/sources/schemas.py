"""Explicit schemas for the input tables. Schemas are never inferred from data."""

# Key and schema of a raw record, which represents a single fetch of a match page.
RAW_KEY = ("fuente", "partido_natural_key")
RAW_RECORD_SCHEMA = (
    "fuente string, partido_natural_key string, source_url string, fetched_at timestamp_ltz, http_status int, "
    "raw_html string, payload_json string, extraction_method string, error string"
)

INPUT_SCHEMAS = {
    "raw_partido": f"id bigint, {RAW_RECORD_SCHEMA}",
    "match_responses": (
        "seq bigint, slug string, url string, http_status int, html string, error string, fetched_at timestamp_ltz"
    ),
    "result_pages": (
        "page_seq bigint, competition string, season string, week int, http_status int, html string, "
        "fetched_at timestamp_ltz"
    ),
    "manifest_entries": "entry_id bigint, manifest string, entry_json string",
    "match_reports": (
        "report_id bigint, published_at timestamp_ltz, match_date date, home_code bigint, away_code bigint, "
        "referee string, video_referee string, "
        "cards array<struct<lado: string, minuto: int, dorsal: int, jugador: string, tipo: string, motivo: string>>, "
        "remarks string"
    ),
    "team_aliases": "federation_code bigint, feed_team_id string, federation_name string, captured_at timestamp_ltz",
}
