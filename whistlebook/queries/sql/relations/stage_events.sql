SELECT partido_natural_key, CAST(place - 1 AS INTEGER) AS event_pos, TRY_CAST(e ->> '$.id' AS BIGINT) AS feed_event_id,
       TRY_CAST(e ->> '$.match_event_kind.id' AS INTEGER) AS kind_id, e ->> '$.match_event_kind.name' AS kind_name,
       e ->> '$.match_event_kind.collection' AS kind_collection,
       TRY_CAST(e ->> '$.lineup.team.id' AS BIGINT) AS equipo_feed_id, e ->> '$.lineup.person.name' AS jugador_nombre,
       ifnull(TRY_CAST(e ->> '$.minute' AS INTEGER), TRY_CAST(regexp_extract(e ->> '$.clock', '^[^+]*') AS INTEGER))
           AS minuto,
       e ->> '$.clock' AS clock, e ->> '$.period' AS period, e ->> '$.decision' AS decision
FROM (
    SELECT partido_natural_key, unnest(feed) AS e, generate_subscripts(feed, 1) AS place
    FROM (SELECT partido_natural_key, doc -> '$.events[*]' AS feed FROM stored_documents WHERE is_staged)
)
