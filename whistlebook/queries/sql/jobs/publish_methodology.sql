WITH incidents AS (
    SELECT partido_id, 'partidos' AS metric, true AS has_team FROM dim_match
    UNION ALL
    SELECT partido_id,
           MAP {'amarilla': 'amarillas', 'segunda_amarilla': 'segundas_amarillas',
                'roja_directa': 'rojas_directas'}[tipo],
           true
    FROM fact_cards
    UNION ALL
    SELECT partido_id, 'penaltis', is_penalty
    FROM match_events
    WHERE kind_collection = 'goal' AND kind_id = 2 OR kind_collection = 'missedPenalty' AND kind_id BETWEEN 4 AND 6
    UNION ALL
    SELECT partido_id, 'faltas', equipo_id IS NOT NULL
    FROM (SELECT md5(partido_natural_key) AS partido_id, comment_pos FROM stage_comments WHERE kind_id = 6)
    LEFT JOIN attribute_fouls USING (partido_id, comment_pos)
    UNION ALL
    SELECT partido_id, 'var_con_impacto', true FROM fact_var_reviews WHERE resultado = 'modifica'
), fates AS (
    SELECT temporada_id, metric,
           CASE WHEN arbitro_principal_id IS NULL THEN 'no_referee' WHEN temporada_id IS NULL THEN 'no_season'
                WHEN has_team THEN 'ranked' ELSE 'no_team' END AS fate
    FROM incidents
    JOIN dim_match USING (partido_id)
    UNION ALL
    SELECT DISTINCT temporada_id, unnest(['partidos', 'amarillas', 'segundas_amarillas', 'rojas_directas', 'penaltis',
                                          'faltas', 'var_con_impacto']), NULL
    FROM dim_match
)
SELECT temporada_id, etiqueta AS temporada_etiqueta, metric, count(fate) AS n_feed,
       count(*) FILTER (fate = 'no_referee') AS n_no_referee, count(*) FILTER (fate = 'no_season') AS n_no_season,
       count(*) FILTER (fate = 'no_team') AS n_no_team, count(*) FILTER (fate = 'ranked') AS n_ranked,
       n_no_referee / nullif(n_feed, 0) AS share_no_referee
FROM fates
LEFT JOIN dim_season USING (temporada_id)
GROUP BY temporada_id, etiqueta, metric
