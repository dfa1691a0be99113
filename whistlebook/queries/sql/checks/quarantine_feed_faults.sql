WITH lists AS (
    SELECT partido_natural_key, name, doc -> ('$.' || name) AS value
    FROM stored_documents, unnest(['events', 'data.comments', 'match.persons_role']) AS listed(name)
    WHERE is_staged
), elements AS (
    SELECT partido_natural_key, name, printf('%s[%d]', name, generate_subscripts(items, 1) - 1) AS json_path,
           unnest(items) AS value
    FROM (SELECT *, value -> '$[*]' AS items FROM lists)
), objects AS (
    SELECT partido_natural_key, name, json_path || '.' AS prefix, value FROM elements WHERE json_type(value) = 'OBJECT'
    UNION ALL
    SELECT partido_natural_key, 'match', 'match.', doc -> '$.match' FROM stored_documents WHERE is_staged
), typed(name, member, bits) AS (
    VALUES ('match', 'id', 64), ('match', 'date', NULL), ('match', 'gameweek.week', 16), ('match', 'home_team.id', 64),
           ('match', 'away_team.id', 64), ('match.persons_role', 'role.id', 32), ('events', 'id', 64),
           ('events', 'match_event_kind.id', 32), ('events', 'lineup.team.id', 64), ('events', 'minute', 32),
           ('data.comments', 'match_comment_kind.id', 32), ('data.comments', 'time', 32)
), members AS (
    SELECT partido_natural_key, prefix || member AS json_path, value -> ('$.' || member) AS found,
           value ->> ('$.' || member) AS text, CAST(1 AS HUGEINT) << (bits - 1) AS beyond
    FROM objects
    JOIN typed USING (name)
), faults AS (
    SELECT partido_natural_key, name AS json_path, 'not_array' AS fault, json_type(value) AS kind
    FROM lists
    WHERE kind <> 'ARRAY'
    UNION ALL
    SELECT partido_natural_key, json_path, 'not_object', coalesce(json_type(value), 'NULL') AS kind
    FROM elements
    WHERE kind <> 'OBJECT'
    UNION ALL
    SELECT partido_natural_key, json_path, 'unreadable', json_type(found)
    FROM members
    WHERE text IS NOT NULL AND NOT coalesce(
        if(beyond IS NULL,
           regexp_matches(text, ':\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)$') AND TRY_CAST(text AS TIMESTAMPTZ) IS NOT NULL,
           regexp_full_match(text, '\s*[+-]?\d+\s*') AND TRY_CAST(text AS HUGEINT) BETWEEN -beyond AND beyond - 1),
        false)
    UNION ALL
    SELECT partido_natural_key, '', 'no_document', NULL
    FROM stored_documents
    WHERE is_staged AND json_type(doc) IS DISTINCT FROM 'OBJECT'
)
SELECT partido_natural_key, json_path, fault,
       CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type
FROM faults
