SELECT arbitro_id, temporada_id, metric, nombre_canonico, partidos_dirigidos, tasa, mediana_liga,
       round((tasa - mediana_liga) * 100) / 100 AS difference,
       ['below', 'equal', 'above'][CAST(sign(difference) AS INTEGER) + 2] AS standing
FROM ranking_metrics
WHERE metric IN ('amarillas', 'faltas')
