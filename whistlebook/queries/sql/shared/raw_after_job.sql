-- The raw table as each landing job leaves it.
WITH work_lists AS (
    SELECT unnest(['season', 'backfill']) AS job, slug, url FROM list_season_matches WHERE status = 'FullTime'
    UNION SELECT 'recent', slug, url FROM list_recent_matches
    UNION SELECT 'round', slug, url FROM list_round_matches WHERE season = '2025-26' AND jornada = 1
    UNION SELECT 'manifest', slug, url FROM normalize_manifest QUALIFY bool_and(is_valid) OVER (PARTITION BY manifest)
), latest_records AS (
    SELECT * FROM build_raw_records
    QUALIFY row_number() OVER (PARTITION BY source_url ORDER BY fetched_at DESC, seq DESC) = 1
), candidates AS (
    SELECT job, r.* REPLACE (slug AS partido_natural_key) FROM work_lists JOIN latest_records r ON url = source_url
    UNION ALL BY NAME
    SELECT unnest(['log', 'stream']) AS job, * FROM build_raw_records
    UNION ALL BY NAME
    SELECT unnest(['season', 'recent', 'round', 'manifest', 'log']) AS job, * EXCLUDE (id) FROM raw_partido
)
SELECT job, fuente, partido_natural_key, source_url, fetched_at, http_status, md5(raw_html) AS html_md5,
       payload_json IS NOT NULL AS has_payload, extraction_method, error, payload_json
FROM candidates
QUALIFY row_number() OVER (PARTITION BY job, fuente, partido_natural_key
                           ORDER BY fetched_at DESC, seq DESC NULLS LAST) = 1
