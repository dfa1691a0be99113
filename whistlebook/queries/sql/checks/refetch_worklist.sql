SELECT *
FROM (
    SELECT slug, url,
           CASE WHEN id IS NULL THEN 'absent' WHEN payload_json IS NULL THEN 'no_payload'
                WHEN (doc ->> '$.match.status') IS DISTINCT FROM 'FullTime' THEN 'not_final' END AS reason,
           fetched_at AS stored_at, doc ->> '$.match.status' AS stored_status
    FROM (SELECT DISTINCT slug, url FROM filter_played)
    LEFT JOIN stored_documents ON partido_natural_key = slug AND fuente = 'liga.example'
)
WHERE reason IS NOT NULL
