-- Each referee's video reviews by type, over all matches and over the first five rounds.
SELECT cut, arbitro_id, temporada_id, tipo_decision_revisada,
       count(if(resultado = 'modifica', 1, NULL)) AS total_modifica,
       count(if(resultado = 'confirma', 1, NULL)) AS total_confirma
FROM fact_var_reviews
JOIN match_cuts USING (partido_id)
GROUP BY ALL
