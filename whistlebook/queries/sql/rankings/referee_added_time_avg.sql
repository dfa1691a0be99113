SELECT arbitro_id, temporada_id, promedio_anadido_partido FROM referee_ranking
