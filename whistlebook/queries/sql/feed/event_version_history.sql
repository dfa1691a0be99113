WITH snapshots AS (
    SELECT seq, fetched_at, row_number() OVER page AS snapshot_no, lead(fetched_at) OVER page AS next_at
    FROM fetched_documents
    WHERE status = 'FullTime' AND json_type(doc, '$.events') = 'ARRAY'
    WINDOW page AS (PARTITION BY source_url ORDER BY fetched_at, seq)
), shown AS (
    SELECT * FROM fetched_events JOIN snapshots USING (seq)
    WHERE feed_event_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY seq, feed_event_id ORDER BY place) = 1
), runs AS (
    SELECT *, snapshot_no - row_number() OVER (
        PARTITION BY url, feed_event_id, kind_id, equipo_feed_id, jugador_nombre, minuto, decision ORDER BY snapshot_no
    ) AS run
    FROM shown
)
SELECT url, feed_event_id,
       CAST(row_number() OVER (PARTITION BY url, feed_event_id ORDER BY min(snapshot_no)) AS INTEGER) AS version_no,
       kind_id, equipo_feed_id, jugador_nombre, minuto, decision, min(fetched_at) AS valid_from,
       last(next_at ORDER BY snapshot_no) AS valid_to
FROM runs
GROUP BY url, feed_event_id, kind_id, equipo_feed_id, jugador_nombre, minuto, decision, run
