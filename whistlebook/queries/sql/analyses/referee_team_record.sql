SELECT arbitro_id, equipo_id, count(*) AS partidos, count(*) FILTER (margin > 0) AS victorias,
       count(*) FILTER (margin = 0) AS empates, count(*) FILTER (margin < 0) AS derrotas,
       CAST(sum(cards) AS BIGINT) AS tarjetas, CAST(sum(penalties_for) AS BIGINT) AS penaltis_a_favor,
       CAST(sum(penalties_against) AS BIGINT) AS penaltis_en_contra
FROM (SELECT *, 2 * goals - sum(goals) OVER (PARTITION BY partido_id) AS margin FROM match_sides WHERE is_meeting)
GROUP BY ALL
