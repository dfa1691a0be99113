SELECT relation_name, column_name, value AS key_value, count(*) AS n_rows
FROM (
    SELECT relation_name, column_name, value
    FROM tested_values
    SEMI JOIN (SELECT * FROM data_test_rules WHERE test_name = 'unique') USING (relation_name, column_name)
    WHERE value IS NOT NULL
    UNION ALL
    SELECT 'partido', 'temporada_id,jornada,equipo_local_id,equipo_visitante_id',
           concat(temporada_id, ',', jornada, ',', equipo_local_id, ',', equipo_visitante_id)
    FROM dim_match
    UNION ALL
    SELECT 'faltas_equipo_partido', 'partido_id,equipo_id', concat(partido_id, ',', equipo_id) FROM fact_fouls
)
GROUP BY ALL
HAVING n_rows > 1
