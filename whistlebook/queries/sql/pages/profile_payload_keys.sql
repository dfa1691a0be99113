SELECT seq, url, coalesce(blob_name, 'none') AS blob_name, coalesce(blob_index, 0) AS blob_index,
       CASE WHEN json_type(body) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN json_type(body) = 'VARCHAR' THEN 'string'
            ELSE lower(json_type(body)) END AS json_type,
       CASE WHEN json_type(body) = 'OBJECT'
            THEN coalesce(array_to_string(list_sort(list_distinct(json_keys(body))), ','), '') END AS top_keys
FROM (SELECT DISTINCT seq, url FROM match_responses)
LEFT JOIN extract_embedded_json USING (seq)
