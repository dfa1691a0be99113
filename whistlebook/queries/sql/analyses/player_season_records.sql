WITH listings AS (
    SELECT partido_id, temporada_id, equipo_id, nombre AS jugador_nombre, bool_or(list_name = 'starts') AS is_start
    FROM lineup_names
    JOIN match_sides USING (partido_id, lado)
    WHERE list_name <> 'staff' AND nombre IS NOT NULL AND temporada_id IS NOT NULL AND equipo_id IS NOT NULL
    GROUP BY ALL
)
SELECT temporada_id, equipo_id, jugador_nombre, count(DISTINCT partido_id) AS n_listed,
       count(DISTINCT partido_id) FILTER (is_start) AS n_starts, count(*) FILTER (kind_id = 10) AS amarillas,
       count(*) FILTER (kind_id = 11) AS segundas_amarillas, count(*) FILTER (kind_id = 12) AS rojas_directas
FROM listings
LEFT JOIN match_events USING (partido_id, equipo_id, jugador_nombre)
GROUP BY ALL
