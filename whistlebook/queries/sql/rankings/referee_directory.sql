SELECT row_number() OVER (ORDER BY nombre_canonico, temporada_etiqueta NULLS LAST, temporada_id) AS posicion,
       nombre_canonico, arbitro_id, temporada_id, temporada_etiqueta
FROM referee_ranking
