SELECT *, row_number() OVER (PARTITION BY temporada_id ORDER BY tasa_modifica DESC, nombre_canonico) AS posicion
FROM (
    SELECT md5(arbitro_var_nombre) AS arbitro_id, temporada_id, arbitro_var_nombre AS nombre_canonico,
           count(*) AS partidos, CAST(sum(reviews) AS BIGINT) AS total_revisiones,
           CAST(sum(overturned) AS BIGINT) AS total_modifica, CAST(sum(upheld) AS BIGINT) AS total_confirma,
           CAST(round(CAST(avg(overturned) AS DECIMAL(28, 12)), 2) AS DOUBLE) AS tasa_modifica
    FROM match_counts
    WHERE arbitro_var_nombre IS NOT NULL AND temporada_id IS NOT NULL
    GROUP BY arbitro_var_nombre, temporada_id
)
