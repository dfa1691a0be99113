SELECT partido_id, equipo_id, count(equipo_id) AS n_faltas FROM attribute_fouls GROUP BY ALL HAVING n_faltas > 0
