SELECT c.partido_id, event_pos, tipo, jugador_nombre, c.lado,
       CASE WHEN bool_or(list_name = 'starts') THEN 'titular' WHEN bool_or(list_name = 'subs') THEN 'suplente'
            WHEN bool_or(list_name = 'staff') THEN 'tecnico' ELSE 'desconocido' END AS receptor_tipo
FROM (
    SELECT *, CASE equipo_id WHEN equipo_local_id THEN 'local' WHEN equipo_visitante_id THEN 'visitante' END AS lado
    FROM match_events
    JOIN dim_match USING (partido_id)
    WHERE tipo IS NOT NULL
) c
LEFT JOIN lineup_names l ON l.partido_id = c.partido_id AND l.lado = c.lado AND nombre = jugador_nombre
GROUP BY ALL
