SELECT arbitro_id, temporada_id, total_amarillas, total_segundas_amarillas, total_rojas_directas FROM referee_ranking
