SELECT md5(partido_natural_key) AS partido_id, topic, count(*) FILTER (is_event) AS n_events,
       count(*) FILTER (NOT is_event) AS n_comments
FROM (
    SELECT partido_natural_key, true AS is_event,
           CASE WHEN kind_id = 10 THEN 'yellow' WHEN kind_id = 11 THEN 'second_yellow' WHEN kind_id = 12 THEN 'red'
                WHEN kind_id BETWEEN 1 AND 3 THEN 'goal' WHEN kind_id BETWEEN 4 AND 6 THEN 'missed_penalty'
                WHEN kind_id IN (13, 14) THEN 'substitution' WHEN kind_id BETWEEN 15 AND 21 THEN 'review' END AS topic
    FROM stage_events
    UNION ALL
    SELECT partido_natural_key, false,
           CASE WHEN kind_id = 20 THEN 'yellow' WHEN kind_id = 22 THEN 'second_yellow' WHEN kind_id = 21 THEN 'red'
                WHEN kind_id IN (8, 12, 29) THEN 'goal' WHEN kind_id IN (14, 15) THEN 'missed_penalty'
                WHEN kind_id = 26 THEN 'substitution' WHEN kind_id = 4 THEN 'review' END
    FROM stage_comments
)
WHERE topic IS NOT NULL
GROUP BY ALL
HAVING n_events <> n_comments
