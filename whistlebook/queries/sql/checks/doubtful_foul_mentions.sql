SELECT equipo_local_id, equipo_visitante_id, equipo_texto, if(is_ambiguous, 'fits_both', 'fits_neither') AS doubt,
       count(*) AS n_fouls, count(DISTINCT partido_id) AS n_matches
FROM attribute_fouls
JOIN dim_match USING (partido_id)
WHERE is_ambiguous OR equipo_id IS NULL
GROUP BY ALL
