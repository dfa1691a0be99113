WITH concerned AS (
    SELECT c.partido_id, c.event_pos, r.decision
    FROM match_events r
    JOIN match_events c ON c.partido_id = r.partido_id AND c.tipo IS NOT NULL
    WHERE r.kind_collection = 'var' AND r.kind_id BETWEEN 19 AND 21
      AND CAST(r.minuto AS BIGINT) - c.minuto BETWEEN 0 AND 2
      AND (r.jugador_nombre IS NULL OR r.jugador_nombre = c.jugador_nombre)
    QUALIFY row_number() OVER (PARTITION BY r.partido_id, r.event_pos ORDER BY c.minuto DESC, c.event_pos DESC) = 1
)
SELECT c.partido_id, c.event_pos, md5(jugador_nombre) AS jugador_id, tipo, minuto, count(r.event_pos) AS n_reviews,
       count(*) FILTER (r.decision = 'cancelled') = 0 AS is_effective
FROM match_events c
LEFT JOIN concerned r ON r.partido_id = c.partido_id AND r.event_pos = c.event_pos
WHERE tipo IS NOT NULL
GROUP BY ALL
