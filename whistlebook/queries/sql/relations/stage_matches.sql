SELECT partido_natural_key, fetched_at,
       TRY_CAST(m ->> '$.id' AS BIGINT) AS feed_match_id, m ->> '$.slug' AS slug,
       TRY_CAST(m ->> '$.date' AS TIMESTAMPTZ) AS fecha, m ->> '$.status' AS status,
       TRY_CAST(m ->> '$.gameweek.week' AS SMALLINT) AS jornada, m ->> '$.season.opta_id' AS temporada_opta_id,
       TRY_CAST(home[1] AS BIGINT) AS equipo_local_feed_id, home[2] AS equipo_local_nombre,
       home[3] AS equipo_local_apodo, home[4] AS equipo_local_boundname, home[5] AS equipo_local_shortname,
       TRY_CAST(away[1] AS BIGINT) AS equipo_visitante_feed_id, away[2] AS equipo_visitante_nombre,
       away[3] AS equipo_visitante_apodo, away[4] AS equipo_visitante_boundname, away[5] AS equipo_visitante_shortname,
       arbitro_principal_nombre, arbitro_var_nombre
FROM (
    SELECT partido_natural_key, fetched_at, doc -> '$.match' AS m,
           json_extract_string(m -> '$.home_team', ['id', 'name', 'nickname', 'boundname', 'shortname']) AS home,
           json_extract_string(m -> '$.away_team', ['id', 'name', 'nickname', 'boundname', 'shortname']) AS away
    FROM stored_documents
    WHERE is_staged
)
JOIN pivot_officials USING (partido_natural_key)
