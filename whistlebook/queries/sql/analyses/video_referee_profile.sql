WITH items AS (
    SELECT arbitro_id, temporada_id, nombre_canonico, 'summary' AS section, 1 AS item_no, NULL AS item, partidos,
           total_revisiones AS revisiones, total_modifica AS modifica, total_confirma AS confirma, tasa_modifica
    FROM video_referee_ranking
    UNION ALL
    SELECT arbitro_id, temporada_id, nombre_canonico, 'var',
           row_number() OVER (PARTITION BY arbitro_id, temporada_id ORDER BY tipo_decision_revisada NULLS LAST),
           tipo_decision_revisada, NULL, total_revisiones, total_modifica, total_confirma, NULL
    FROM video_referee_breakdown
)
SELECT arbitro_id, temporada_id, nombre_canonico, etiqueta AS temporada_etiqueta, section,
       CAST(item_no AS INTEGER) AS item_no, item, metric, total, IF(metric = 'modifica', tasa_modifica, NULL) AS tasa
FROM (UNPIVOT items ON partidos, revisiones, modifica, confirma INTO NAME metric VALUE total)
JOIN dim_season USING (temporada_id)
