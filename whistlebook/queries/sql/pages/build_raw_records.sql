WITH blobs AS (
    SELECT seq,
           max(body) FILTER (blob_name = 'next_data') AS main,
           string_agg(body, ',' ORDER BY blob_index) FILTER (blob_name = 'other_json_scripts') AS rest
    FROM extract_embedded_json
    GROUP BY seq
)
SELECT r.seq, 'liga.example' AS fuente, CASE WHEN slug <> '' THEN slug ELSE url END AS partido_natural_key,
       url AS source_url, fetched_at, http_status,
       CASE WHEN http_status IS NOT NULL THEN html END AS raw_html,
       CASE WHEN b.seq IS NOT NULL
            THEN '{' || concat_ws(',', '"next_data":' || main, '"other_json_scripts":[' || rest || ']') || '}'
       END AS payload_json,
       CASE WHEN main IS NOT NULL THEN 'next_data' WHEN rest IS NOT NULL THEN 'other_json_scripts' END
           AS extraction_method,
       CASE WHEN http_status IS NULL THEN error END AS error
FROM (SELECT DISTINCT * FROM match_responses) r
LEFT JOIN blobs b ON b.seq = r.seq AND r.http_status = 200
