SELECT event_key AS evento_var_id, feed_event_id, partido_id, arbitro_principal_id,
       md5(arbitro_var_nombre) AS arbitro_var_id, minuto,
       CASE WHEN kind_id BETWEEN 15 AND 16 THEN 'gol' WHEN kind_id BETWEEN 17 AND 18 THEN 'penalti'
            WHEN kind_id BETWEEN 19 AND 21 THEN 'tarjeta' END AS tipo_decision_revisada,
       MAP {'confirmed': 'confirma', 'cancelled': 'modifica'}[decision] AS resultado
FROM match_events
JOIN match_details USING (partido_id)
WHERE kind_collection = 'var'
