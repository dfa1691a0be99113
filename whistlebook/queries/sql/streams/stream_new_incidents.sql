SELECT DISTINCT url, feed_event_id,
       CASE WHEN kind_id BETWEEN 10 AND 12 THEN 'card'
            WHEN collection = 'goal' AND kind_id = 2 OR collection = 'missedPenalty' AND kind_id BETWEEN 4 AND 6
            THEN 'penalty'
            WHEN collection = 'var' THEN 'review' END AS incident
FROM fetched_events
WHERE feed_event_id IS NOT NULL AND incident IS NOT NULL
