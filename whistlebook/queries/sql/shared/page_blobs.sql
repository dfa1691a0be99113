-- The valid JSON blobs of each page: its first main script, and its other scripts of the JSON type.
WITH named AS (
    SELECT *,
           CASE WHEN place = min(place) FILTER (script_id = '__NEXT_DATA__') OVER (PARTITION BY origin, seq)
                THEN 'next_data'
                WHEN script_type = 'application/json' THEN 'other_json_scripts' END AS blob_name
    FROM page_scripts
)
SELECT origin, seq, blob_name, body,
       CAST(row_number() OVER (PARTITION BY origin, seq, blob_name ORDER BY place) - 1 AS INTEGER) AS blob_index
FROM named
WHERE blob_name IS NOT NULL AND json_valid(body)
