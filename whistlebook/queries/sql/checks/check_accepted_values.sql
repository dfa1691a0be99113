SELECT relation_name, column_name, bad_value, count(*) AS n_rows
FROM (
    SELECT 'tarjeta' AS relation_name, 'tipo' AS column_name, tipo AS bad_value
    FROM fact_cards WHERE tipo NOT IN ('amarilla', 'segunda_amarilla', 'roja_directa')
    UNION ALL
    SELECT 'evento_var', 'tipo_decision_revisada', tipo_decision_revisada
    FROM fact_var_reviews WHERE tipo_decision_revisada NOT IN ('gol', 'penalti', 'tarjeta')
    UNION ALL
    SELECT 'evento_var', 'resultado', resultado FROM fact_var_reviews WHERE resultado NOT IN ('confirma', 'modifica')
    UNION ALL
    SELECT 'stg_evento', 'kind_id', CAST(kind_id AS VARCHAR)
    FROM stage_events WHERE kind_id NOT BETWEEN 1 AND 6 AND kind_id NOT BETWEEN 10 AND 21
    UNION ALL
    SELECT 'stg_evento', 'kind_collection', kind_collection
    FROM stage_events WHERE kind_collection NOT IN ('goal', 'missedPenalty', 'booking', 'substitution', 'var')
    UNION ALL
    SELECT 'stg_evento', 'decision', decision FROM stage_events WHERE decision NOT IN ('confirmed', 'cancelled')
    UNION ALL
    SELECT 'stg_comentario', 'kind_id', CAST(kind_id AS VARCHAR)
    FROM stage_comments WHERE kind_id NOT BETWEEN 1 AND 31 OR kind_id IN (19, 27, 30)
)
GROUP BY ALL
