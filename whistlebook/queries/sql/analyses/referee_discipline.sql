WITH sent_off AS (
    SELECT partido_id, count(DISTINCT jugador_id) + count(*) FILTER (jugador_id IS NULL) AS players
    FROM fact_cards
    WHERE tipo <> 'amarilla'
    GROUP BY ALL
)
SELECT arbitro_id, temporada_id, count(*) AS partidos_dirigidos,
       CAST(sum(yellows + seconds) AS BIGINT) AS amonestaciones, CAST(ifnull(sum(players), 0) AS BIGINT) AS expulsiones,
       count(players) AS partidos_con_expulsion,
       CAST(round(CAST(amonestaciones / count(*) AS DECIMAL(28, 12)), 2) AS DOUBLE) AS tasa_amonestaciones,
       CAST(round(CAST(expulsiones / count(*) AS DECIMAL(28, 12)), 2) AS DOUBLE) AS tasa_expulsiones
FROM match_counts
LEFT JOIN sent_off USING (partido_id)
WHERE arbitro_id IS NOT NULL AND temporada_id IS NOT NULL
GROUP BY arbitro_id, temporada_id
