SELECT arbitro_id, temporada_id, partidos_dirigidos FROM referee_ranking
