-- The staged events with the ids of their match and, if it is known, their team.
SELECT e.*, md5(partido_natural_key) AS partido_id, md5(CAST(feed_event_id AS VARCHAR)) AS event_key, t.equipo_id,
       contains(clock, '+') AS es_tiempo_anadido,
       MAP {10: 'amarilla', 11: 'segunda_amarilla', 12: 'roja_directa'}[kind_id] AS tipo,
       (kind_collection = 'goal' AND kind_id = 2 OR kind_collection = 'missedPenalty' AND kind_id BETWEEN 4 AND 6)
           AND t.equipo_id IS NOT NULL AS is_penalty
FROM stage_events e
LEFT JOIN dim_team t USING (equipo_feed_id)
