SELECT md5(jugador_nombre) AS jugador_id, jugador_nombre AS nombre_canonico
FROM stage_events
GROUP BY ALL
HAVING jugador_id IS NOT NULL
