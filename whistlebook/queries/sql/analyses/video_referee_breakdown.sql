SELECT arbitro_var_id AS arbitro_id, temporada_id, arbitro_var_nombre AS nombre_canonico, tipo_decision_revisada,
       count(*) AS total_revisiones, count(nullif(resultado, 'confirma')) AS total_modifica,
       count(nullif(resultado, 'modifica')) AS total_confirma
FROM fact_var_reviews
JOIN match_details USING (partido_id)
WHERE arbitro_var_id IS NOT NULL AND temporada_id IS NOT NULL
GROUP BY ALL
