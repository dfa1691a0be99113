SELECT slug, listed_at, min(c.fetched_at) AS captured_at,
       (epoch_us(captured_at) - epoch_us(listed_at)) // 1000000 AS delay_seconds
FROM (SELECT slug, url, min(fetched_at) AS listed_at FROM listed_matches WHERE status = 'FullTime' GROUP BY ALL)
LEFT JOIN fetched_documents c
    ON c.source_url = url AND c.status = 'FullTime'
    AND c.fetched_at BETWEEN listed_at AND listed_at + INTERVAL 336 HOURS
GROUP BY slug, listed_at
