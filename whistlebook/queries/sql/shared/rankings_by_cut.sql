-- The referee ranking over all matches, and over the first five rounds.
WITH totals AS (
    SELECT cut, arbitro_id, temporada_id, count(*) AS n, avg(added) AS mean_added,
           CAST(sum(ifnull(COLUMNS('^(yellows|seconds|reds|penalties|fouls|overturned)$'), 0)) AS BIGINT) AS '\1'
    FROM (SELECT *, unnest(if(jornada BETWEEN 1 AND 5, ['all', 'first five'], ['all'])) AS cut FROM match_counts)
    GROUP BY cut, arbitro_id, temporada_id
), unrounded AS (
    SELECT *, yellows / n AS tasa_amarillas, seconds / n AS tasa_segundas_amarillas, reds / n AS tasa_rojas_directas,
           penalties / n AS tasa_penaltis, fouls / n AS tasa_faltas, overturned / n AS tasa_var_con_impacto,
           median(yellows / n) OVER league AS mediana_liga_tasa_amarillas,
           median(fouls / n) OVER league AS mediana_liga_tasa_faltas
    FROM totals
    JOIN dim_referee USING (arbitro_id)
    JOIN dim_season USING (temporada_id)
    WINDOW league AS (PARTITION BY cut, temporada_id)
)
SELECT cut, arbitro_id, temporada_id, nombre_canonico, etiqueta AS temporada_etiqueta, n AS partidos_dirigidos,
       yellows AS total_amarillas, seconds AS total_segundas_amarillas, reds AS total_rojas_directas,
       penalties AS total_penaltis, fouls AS total_faltas, overturned AS decisiones_var_con_impacto,
       mean_added AS promedio_anadido_partido,
       CAST(round(CAST(COLUMNS('(.*tasa_.*)') AS DECIMAL(28, 12)), 2) AS DOUBLE) AS '\1'
FROM unrounded
