SELECT DISTINCT temporada_id, mediana_liga_tasa_amarillas, mediana_liga_tasa_faltas FROM referee_ranking
