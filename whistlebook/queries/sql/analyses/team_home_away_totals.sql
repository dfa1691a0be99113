SELECT equipo_id, temporada_id, lado, count(*) AS partidos, count(DISTINCT arbitro_id) AS arbitros,
       CAST(sum(cards) AS BIGINT) AS tarjetas, CAST(sum(penalties_for) AS BIGINT) AS penaltis_a_favor,
       CAST(sum(penalties_against) AS BIGINT) AS penaltis_en_contra, CAST(sum(fouls) AS BIGINT) AS faltas
FROM match_sides
WHERE equipo_id IS NOT NULL AND temporada_id IS NOT NULL
GROUP BY ALL
