SELECT *, ifnull(nearest_card_gap > 2, true) AS is_flagged
FROM (
    SELECT partido_id, feed_event_id, minuto,
           (SELECT min(abs(CAST(c.minuto AS BIGINT) - r.minuto)) FROM fact_cards c WHERE c.partido_id = r.partido_id)
               AS nearest_card_gap
    FROM fact_var_reviews r
    WHERE tipo_decision_revisada = 'tarjeta' AND resultado = 'modifica'
)
