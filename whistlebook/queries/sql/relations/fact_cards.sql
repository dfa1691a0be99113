SELECT event_key AS tarjeta_id, feed_event_id, partido_id, md5(jugador_nombre) AS jugador_id, equipo_id, tipo, minuto,
       es_tiempo_anadido
FROM match_events
WHERE tipo IS NOT NULL
