-- Every results page with its data, marking the latest fetch of each round.
SELECT competition, season, week, http_status, fetched_at, body -> '$.props.pageProps' AS data,
       row_number() OVER (PARTITION BY competition, season, week ORDER BY fetched_at DESC, page_seq DESC) = 1
           AS is_latest
FROM (SELECT DISTINCT * FROM result_pages)
LEFT JOIN page_blobs ON origin = 'results' AND seq = page_seq AND blob_name = 'next_data'
