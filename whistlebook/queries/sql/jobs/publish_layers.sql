SELECT 'staging' AS layer, 'stg_partido' AS relation_name, count(*) AS n_rows FROM stage_matches
UNION ALL SELECT 'staging', 'stg_evento', count(*) FROM stage_events
UNION ALL SELECT 'staging', 'stg_comentario', count(*) FROM stage_comments
UNION ALL SELECT 'silver', 'temporada', count(*) FROM dim_season
UNION ALL SELECT 'silver', 'equipo', count(*) FROM dim_team
UNION ALL SELECT 'silver', 'arbitro', count(*) FROM dim_referee
UNION ALL SELECT 'silver', 'jugador', count(*) FROM dim_player
UNION ALL SELECT 'silver', 'partido', count(*) FROM dim_match
UNION ALL SELECT 'silver', 'tarjeta', count(*) FROM fact_cards
UNION ALL SELECT 'silver', 'penalti', count(*) FROM fact_penalties
UNION ALL SELECT 'silver', 'evento_var', count(*) FROM fact_var_reviews
UNION ALL SELECT 'silver', 'faltas_equipo_partido', count(*) FROM fact_fouls
UNION ALL SELECT 'silver', 'anadido_partido', count(*) FROM fact_added_time
UNION ALL SELECT 'gold', 'v_ranking_arbitro', count(*) FROM referee_ranking
UNION ALL SELECT 'gold', 'v_resumen_partido', count(*) FROM match_summary
UNION ALL SELECT 'gold', 'v_evento_arbitro', count(*) FROM referee_events
UNION ALL SELECT 'gold', 'v_ficha_arbitro_equipo', count(*) FROM referee_team_breakdown
UNION ALL SELECT 'gold', 'v_ficha_arbitro_var', count(*) FROM referee_var_breakdown
