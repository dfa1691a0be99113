-- The true counts that the sketches estimate.
SELECT scope, entity, count(value) AS n_mentions, count(DISTINCT value) AS n_distinct
FROM (
    SELECT partido_natural_key, unnest(['player', 'event']) AS entity,
           unnest([jugador_nombre, CAST(feed_event_id AS VARCHAR)]) AS value
    FROM scan_raw
    LEFT JOIN stage_events USING (partido_natural_key)
    UNION ALL
    SELECT partido_natural_key, 'referee', unnest([arbitro_principal_nombre, arbitro_var_nombre]) FROM stage_matches
    UNION ALL
    SELECT partido_natural_key, 'team', CAST(unnest([equipo_local_feed_id, equipo_visitante_feed_id]) AS VARCHAR)
    FROM stage_matches
)
JOIN (
    SELECT DISTINCT partido_natural_key, unnest([temporada_opta_id, NULL]) AS scope FROM stage_matches
) USING (partido_natural_key)
GROUP BY ALL
