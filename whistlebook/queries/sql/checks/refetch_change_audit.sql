SELECT f.partido_natural_key,
       (SELECT count(*) FROM build_raw_records r WHERE r.partido_natural_key = f.partido_natural_key) AS n_responses,
       f.seq,
       CASE WHEN s.id IS NULL THEN 'inserted'
            WHEN s.fetched_at > f.fetched_at THEN 'ignored_late'
            WHEN s.payload_json IS NOT NULL AND f.payload_json IS NULL THEN 'payload_lost'
            WHEN s.payload_json IS NULL AND f.payload_json IS NOT NULL THEN 'payload_gained'
            ELSE 'replaced' END AS effect,
       CASE WHEN s.payload_json IS NOT NULL THEN (
           SELECT count(*) FROM stage_events e
           WHERE e.partido_natural_key = f.partido_natural_key AND kind_id BETWEEN 10 AND 12
       ) END AS stored_cards,
       CASE WHEN f.payload_json IS NOT NULL THEN (
           SELECT count(*) FROM fetched_events e WHERE e.seq = f.seq AND kind_id BETWEEN 10 AND 12
       ) END AS fetched_cards
FROM fetched_documents f
LEFT JOIN raw_partido s ON s.fuente = f.fuente AND s.partido_natural_key = f.partido_natural_key
WHERE f.is_latest
