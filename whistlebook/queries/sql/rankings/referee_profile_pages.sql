WITH team_items AS (
    SELECT b.*, t.nombre_canonico AS item,
           row_number() OVER (PARTITION BY arbitro_id, temporada_id ORDER BY item NULLS LAST, equipo_id) AS item_no
    FROM referee_team_breakdown b
    JOIN dim_team t USING (equipo_id)
), review_items AS (
    SELECT *, tipo_decision_revisada AS item,
           row_number() OVER (PARTITION BY arbitro_id, temporada_id ORDER BY item NULLS LAST) AS item_no
    FROM referee_var_breakdown
), figures AS (
    SELECT arbitro_id, temporada_id, 'summary' AS section, 1 AS item_no, NULL AS item, metric, total, tasa
    FROM ranking_metrics
    UNION ALL
    SELECT arbitro_id, temporada_id, 'summary', 1, NULL, 'partidos', partidos_dirigidos, NULL FROM referee_ranking
    UNION ALL
    SELECT arbitro_id, temporada_id, 'team', item_no, item, figure[7:], total, NULL
    FROM (UNPIVOT team_items ON COLUMNS('^total_') INTO NAME figure VALUE total)
    UNION ALL
    SELECT arbitro_id, temporada_id, 'var', item_no, item, figure[7:], total, NULL
    FROM (UNPIVOT review_items ON COLUMNS('^total_') INTO NAME figure VALUE total)
)
SELECT arbitro_id, temporada_id, nombre_canonico, temporada_etiqueta, section, CAST(item_no AS INTEGER) AS item_no,
       item, metric, total, tasa
FROM figures
JOIN referee_ranking USING (arbitro_id, temporada_id)
