-- The name with the most matches; on a tie, the least.
SELECT nombre_canonico FROM referee_ranking GROUP BY ALL ORDER BY sum(partidos_dirigidos) DESC, nombre_canonico LIMIT 1
