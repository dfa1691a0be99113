WITH gaps AS (
    SELECT 'stg_partido' AS relation_name, *
    FROM (UNPIVOT (SELECT partido_natural_key, COLUMNS(* EXCLUDE (partido_natural_key, fetched_at)) IS NULL
                   FROM stage_matches)
          ON COLUMNS(* EXCLUDE (partido_natural_key)) INTO NAME column_name VALUE is_missing)
    UNION ALL
    SELECT 'stg_evento', *
    FROM (UNPIVOT (SELECT partido_natural_key, COLUMNS(* EXCLUDE (partido_natural_key, event_pos)) IS NULL
                   FROM stage_events)
          ON COLUMNS(* EXCLUDE (partido_natural_key)) INTO NAME column_name VALUE is_missing)
    UNION ALL
    SELECT 'stg_comentario', *
    FROM (UNPIVOT (SELECT partido_natural_key, COLUMNS(* EXCLUDE (partido_natural_key, comment_pos)) IS NULL
                   FROM stage_comments)
          ON COLUMNS(* EXCLUDE (partido_natural_key)) INTO NAME column_name VALUE is_missing)
)
SELECT temporada_opta_id, relation_name, column_name, count(*) AS n_rows, count(*) FILTER (is_missing) AS n_missing,
       n_missing / n_rows AS missing_share
FROM gaps
JOIN stage_matches USING (partido_natural_key)
GROUP BY ALL
