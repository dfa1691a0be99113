SELECT source_url AS url, seq, fetched_at AS changed_at,
       lag(status) OVER (PARTITION BY source_url ORDER BY fetched_at, seq) AS previous_status, status
FROM fetched_documents
WHERE status IS NOT NULL
QUALIFY previous_status IS DISTINCT FROM status
