WITH RECURSIVE walked AS (
    SELECT id, fetched_at, '$' AS json_path, CAST(payload_json AS JSON) AS node
    FROM raw_partido
    WHERE json_valid(payload_json)
    UNION ALL
    SELECT id, fetched_at, json_path || ifnull('.' || member, '[]'), child
    FROM (
        SELECT id, fetched_at, json_path, unnest(json_keys(node)) AS member,
               unnest(if(json_type(node) = 'ARRAY', node -> '$[*]', node -> '$.*')) AS child
        FROM walked
        WHERE json_type(node) IN ('ARRAY', 'OBJECT')
    )
)
SELECT json_path,
       CASE WHEN json_type(node) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN json_type(node) = 'VARCHAR' THEN 'string'
            ELSE lower(ifnull(json_type(node), 'null')) END AS json_type,
       count(*) AS n_values, count(DISTINCT id) AS n_payloads,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM walked
GROUP BY ALL
