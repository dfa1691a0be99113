-- Each match with the number of its facts of every kind.
SELECT m.*,
       (SELECT count(*) FROM fact_cards f WHERE f.partido_id = m.partido_id AND tipo = 'amarilla') AS yellows,
       (SELECT count(*) FROM fact_cards f WHERE f.partido_id = m.partido_id AND tipo = 'segunda_amarilla') AS seconds,
       (SELECT count(*) FROM fact_cards f WHERE f.partido_id = m.partido_id AND tipo = 'roja_directa') AS reds,
       (SELECT count(*) FROM fact_penalties f WHERE f.partido_id = m.partido_id) AS penalties,
       (SELECT CAST(sum(n_faltas) AS BIGINT) FROM fact_fouls f WHERE f.partido_id = m.partido_id) AS fouls,
       (SELECT count(*) FROM fact_var_reviews f WHERE f.partido_id = m.partido_id) AS reviews,
       (SELECT count(*) FROM fact_var_reviews f WHERE f.partido_id = m.partido_id AND resultado = 'modifica')
           AS overturned,
       (SELECT count(*) FROM fact_var_reviews f WHERE f.partido_id = m.partido_id AND resultado = 'confirma') AS upheld,
       minutos_primera, minutos_segunda,
       if(a.partido_id IS NULL, NULL, list_sum([0, minutos_primera, minutos_segunda])) AS added
FROM match_details m
LEFT JOIN fact_added_time a ON a.partido_id = m.partido_id
