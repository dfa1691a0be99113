-- The events in every record of the response log.
SELECT seq, source_url AS url, place, TRY_CAST(e ->> '$.id' AS BIGINT) AS feed_event_id,
       TRY_CAST(e ->> '$.match_event_kind.id' AS INTEGER) AS kind_id,
       e ->> '$.match_event_kind.collection' AS collection,
       TRY_CAST(e ->> '$.lineup.team.id' AS BIGINT) AS equipo_feed_id, e ->> '$.lineup.person.name' AS jugador_nombre,
       ifnull(TRY_CAST(e ->> '$.minute' AS INTEGER), TRY_CAST(regexp_extract(e ->> '$.clock', '^[^+]*') AS INTEGER))
           AS minuto,
       e ->> '$.decision' AS decision
FROM (
    SELECT seq, source_url, unnest(feed) AS e, generate_subscripts(feed, 1) AS place
    FROM (SELECT seq, source_url, doc -> '$.events[*]' AS feed FROM fetched_documents)
)
