-- The ranking with one row per metric.
SELECT arbitro_id, temporada_id, nombre_canonico, temporada_etiqueta, partidos_dirigidos,
       unnest(['amarillas', 'segundas_amarillas', 'rojas_directas', 'penaltis', 'faltas', 'var_con_impacto']) AS metric,
       unnest([total_amarillas, total_segundas_amarillas, total_rojas_directas, total_penaltis, total_faltas,
               decisiones_var_con_impacto]) AS total,
       unnest([tasa_amarillas, tasa_segundas_amarillas, tasa_rojas_directas, tasa_penaltis, tasa_faltas,
               tasa_var_con_impacto]) AS tasa,
       unnest([mediana_liga_tasa_amarillas, NULL, NULL, NULL, mediana_liga_tasa_faltas, NULL]) AS mediana_liga
FROM referee_ranking
