SELECT arbitro_id, temporada_id, total_penaltis FROM referee_ranking
