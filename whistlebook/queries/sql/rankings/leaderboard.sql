SELECT temporada_id, temporada_etiqueta, metric, sort_by,
       row_number() OVER (
           PARTITION BY temporada_id, metric, sort_by ORDER BY if(sort_by = 'rate', tasa, total) DESC, nombre_canonico
       ) AS posicion,
       nombre_canonico, partidos_dirigidos, total, tasa, mediana_liga
FROM (SELECT *, unnest(['rate', 'total']) AS sort_by FROM ranking_metrics)
