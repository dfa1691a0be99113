SELECT partido_id, arbitro_id, fecha, row_number() OVER career AS match_no, yellows AS amarillas, fouls AS faltas,
       avg(yellows) OVER career AS running_amarillas,
       avg(yellows) OVER (career ROWS 4 PRECEDING) AS last5_amarillas,
       avg(fouls) OVER (career ROWS 4 PRECEDING) AS last5_faltas
FROM match_counts
WHERE arbitro_id IS NOT NULL AND fecha IS NOT NULL AND status = 'FullTime'
WINDOW career AS (PARTITION BY arbitro_id ORDER BY fecha, partido_id)
