SELECT arbitro_id, temporada_id, count(*) AS partidos_dirigidos,
       count(COLUMNS('^(minutos_.*)')) AS 'partidos_con_\1', avg(COLUMNS('^(minutos_.*)')) AS 'promedio_\1'
FROM match_details
LEFT JOIN fact_added_time USING (partido_id)
WHERE arbitro_id IS NOT NULL AND temporada_id IS NOT NULL
GROUP BY ALL
