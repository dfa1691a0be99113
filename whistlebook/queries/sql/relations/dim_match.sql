SELECT md5(partido_natural_key) AS partido_id, md5(temporada_opta_id) AS temporada_id, jornada,
       CAST(make_timestamp(epoch_us(fecha)) AS DATE) AS fecha,
       md5(CAST(equipo_local_feed_id AS VARCHAR)) AS equipo_local_id,
       md5(CAST(equipo_visitante_feed_id AS VARCHAR)) AS equipo_visitante_id,
       md5(arbitro_principal_nombre) AS arbitro_principal_id, partido_natural_key AS slug
FROM stage_matches
