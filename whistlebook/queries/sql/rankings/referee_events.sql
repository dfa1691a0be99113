SELECT arbitro_id, temporada_id, incident.*
FROM (
    SELECT partido_id, tipo AS tipo_evento, minuto, equipo_id FROM fact_cards
    UNION ALL SELECT partido_id, 'penalti', minuto, equipo_a_favor_id FROM fact_penalties
    UNION ALL SELECT partido_id, 'var_' || resultado, minuto, NULL FROM fact_var_reviews
) incident
JOIN match_details USING (partido_id)
WHERE arbitro_id IS NOT NULL
