SELECT arbitro_id, temporada_id, nombre_canonico, temporada_etiqueta, partidos_dirigidos,
       total_amarillas, tasa_amarillas, total_segundas_amarillas, tasa_segundas_amarillas,
       total_rojas_directas, tasa_rojas_directas, total_penaltis, tasa_penaltis, total_faltas, tasa_faltas,
       decisiones_var_con_impacto, tasa_var_con_impacto
FROM referee_ranking SEMI JOIN busiest_referee USING (nombre_canonico)
