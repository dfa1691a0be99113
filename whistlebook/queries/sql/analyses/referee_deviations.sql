WITH appearances AS (
    SELECT arbitro_id, temporada_id, equipo_id, yellows FROM match_sides WHERE is_meeting
), compared AS (
    SELECT *, (
        SELECT avg(o.yellows) FROM appearances o
        WHERE o.equipo_id = a.equipo_id AND o.temporada_id = a.temporada_id AND o.arbitro_id <> a.arbitro_id
    ) AS baseline
    FROM appearances a
)
SELECT arbitro_id, temporada_id, count(*) AS n_appearances, CAST(sum(yellows) AS BIGINT) AS observed,
       sum(baseline) AS expected, CASE WHEN expected > 0 THEN observed / expected END AS ratio,
       CASE WHEN expected > 0 THEN abs(observed - expected) > 1.96 * sqrt(expected) END AS is_deviant
FROM compared
WHERE baseline IS NOT NULL
GROUP BY arbitro_id, temporada_id
