WITH expected AS (
    SELECT competition, season, listed.slug, m.partido_id IS NOT NULL AS landed,
           temporada_id IS NOT NULL AND m.jornada IS NOT NULL AND fecha IS NOT NULL
               AND equipo_local_id IS NOT NULL AND equipo_visitante_id IS NOT NULL AS has_fields,
           arbitro_principal_id IS NOT NULL AS has_referee,
           (SELECT count(*) FROM fact_fouls f WHERE f.partido_id = m.partido_id) = 2 AS has_fouls,
           minutos_primera IS NOT NULL AND minutos_segunda IS NOT NULL AS has_added_time
    FROM (SELECT DISTINCT competition, season, slug FROM list_season_matches WHERE status = 'FullTime') listed
    LEFT JOIN dim_match m ON m.slug = listed.slug
    LEFT JOIN fact_added_time a ON a.partido_id = m.partido_id
)
SELECT competition, season, count(slug) AS n_expected, count(*) FILTER (landed) AS n_landed,
       count(*) FILTER (has_fields) AS n_with_fields, count(*) FILTER (has_referee) AS n_with_referee,
       count(*) FILTER (has_fouls) AS n_with_fouls, count(*) FILTER (has_added_time) AS n_with_added_time,
       count(*) FILTER (has_fields AND has_referee AND has_fouls AND has_added_time) AS n_complete,
       n_expected > 0 AND n_landed = n_expected AS all_landed
FROM (SELECT DISTINCT competition, season FROM result_pages)
LEFT JOIN expected USING (competition, season)
GROUP BY competition, season
