SELECT md5(CAST(feed_id AS VARCHAR)) AS equipo_id, feed_id AS equipo_feed_id, max(nombre) AS nombre_canonico,
       max(COLUMNS('apodo|boundname|shortname'))
FROM (
    SELECT COLUMNS('equipo_local_(.*)') AS '\1' FROM stage_matches
    UNION ALL
    SELECT COLUMNS('equipo_visitante_.*') FROM stage_matches
)
WHERE feed_id IS NOT NULL
GROUP BY feed_id
