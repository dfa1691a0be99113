SELECT event_key AS penalti_id, feed_event_id, partido_id, equipo_id AS equipo_a_favor_id,
       if(equipo_id = equipo_local_id, equipo_visitante_id, equipo_local_id) AS equipo_en_contra_id,
       minuto, es_tiempo_anadido
FROM match_events
JOIN dim_match USING (partido_id)
WHERE is_penalty
