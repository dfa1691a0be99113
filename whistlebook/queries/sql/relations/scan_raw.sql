SELECT partido_natural_key, source_url, fetched_at, payload_json
FROM raw_partido
WHERE fuente = 'liga.example' AND payload_json IS NOT NULL
