SELECT relation_name, column_name, orphan_value, count(*) AS n_rows
FROM (
    SELECT 'partido' AS relation_name, 'temporada_id' AS column_name, temporada_id AS orphan_value
    FROM dim_match ANTI JOIN dim_season USING (temporada_id)
    UNION ALL
    SELECT 'partido', 'equipo_local_id', equipo_local_id
    FROM dim_match ANTI JOIN dim_team ON equipo_id = equipo_local_id
    UNION ALL
    SELECT 'partido', 'equipo_visitante_id', equipo_visitante_id
    FROM dim_match ANTI JOIN dim_team ON equipo_id = equipo_visitante_id
    UNION ALL SELECT 'tarjeta', 'partido_id', partido_id FROM fact_cards ANTI JOIN dim_match USING (partido_id)
    UNION ALL SELECT 'penalti', 'partido_id', partido_id FROM fact_penalties ANTI JOIN dim_match USING (partido_id)
    UNION ALL SELECT 'evento_var', 'partido_id', partido_id FROM fact_var_reviews ANTI JOIN dim_match USING (partido_id)
    UNION ALL
    SELECT 'stg_evento', 'equipo_feed_id', CAST(equipo_feed_id AS VARCHAR)
    FROM stage_events ANTI JOIN dim_team USING (equipo_feed_id)
    UNION ALL
    SELECT 'match_reports', side, CAST(code AS VARCHAR)
    FROM (SELECT unnest(['home_code', 'away_code']) AS side, unnest([home_code, away_code]) AS code FROM match_reports)
    ANTI JOIN team_aliases ON federation_code = code
)
WHERE orphan_value IS NOT NULL
GROUP BY ALL
