SELECT partido_id, event_pos, equipo_id AS equipo_a_favor_id, minuto,
       MAP {2: 'scored', 4: 'missed', 5: 'post', 6: 'saved'}[kind_id] AS outcome,
       CASE WHEN EXISTS (
                SELECT 1 FROM match_events r
                WHERE r.partido_id = p.partido_id AND r.kind_collection = 'var' AND r.kind_id = 18
                  AND r.decision = 'cancelled' AND CAST(p.minuto AS BIGINT) - r.minuto BETWEEN 0 AND 3
            ) THEN 'var'
            WHEN minuto IS NOT NULL THEN 'field' END AS origin
FROM match_events p
WHERE is_penalty
