SELECT temporada_id,
       temporada_opta_id || printf('-%02d', (TRY_CAST(temporada_opta_id AS BIGINT) + 1) % 100) AS etiqueta,
       min(fecha) AS fecha_inicio, max(fecha) AS fecha_fin, count(DISTINCT jornada) AS n_jornadas
FROM match_details
WHERE temporada_id IS NOT NULL
GROUP BY ALL
