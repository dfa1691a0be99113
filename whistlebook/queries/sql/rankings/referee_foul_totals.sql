SELECT arbitro_id, temporada_id, total_faltas FROM referee_ranking
