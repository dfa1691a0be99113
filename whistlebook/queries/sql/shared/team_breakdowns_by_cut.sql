-- Each referee's counts by team, over all matches and over the first five rounds.
SELECT cut, arbitro_id, temporada_id, equipo_id,
       count(*) FILTER (counted = 'amarilla') AS total_amarillas,
       count(*) FILTER (counted = 'segunda_amarilla') AS total_segundas_amarillas,
       count(*) FILTER (counted = 'roja_directa') AS total_rojas_directas,
       count(*) FILTER (counted = 'for') AS total_penaltis_a_favor,
       count(*) FILTER (counted = 'against') AS total_penaltis_en_contra,
       count(*) FILTER (counted = 'foul') AS total_faltas
FROM (
    SELECT *, if(temporada_id IS NULL OR equipo_id IS NULL, NULL, kind) AS counted
    FROM team_incidents
    JOIN match_cuts USING (partido_id)
)
GROUP BY ALL
