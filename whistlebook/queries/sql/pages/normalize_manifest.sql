WITH parsed AS (
    SELECT entry_id, manifest, CASE WHEN json_valid(entry_json) THEN entry_json END AS entry FROM manifest_entries
), members AS (
    SELECT entry_id, manifest,
           CASE WHEN json_type(entry, '$.slug') = 'VARCHAR' THEN nullif(entry ->> '$.slug', '') END AS given_slug,
           nullif(CASE WHEN json_type(entry) = 'VARCHAR' THEN entry ->> '$'
                       WHEN json_type(entry, '$.url') = 'VARCHAR' THEN entry ->> '$.url' END, '') AS url
    FROM parsed
)
SELECT entry_id, manifest, CASE WHEN url IS NOT NULL THEN coalesce(given_slug, url) END AS slug, url,
       url IS NOT NULL AS is_valid
FROM members
