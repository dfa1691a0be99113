-- The matches on every good results page, older fetches included.
SELECT competition, season, week AS jornada, slug, 'https://liga.example/partido/' || slug AS url, status,
       fetched_at, is_latest
FROM (
    SELECT *, listed ->> '$.slug' AS slug, listed ->> '$.status' AS status
    FROM (SELECT *, unnest(data -> '$.matches[*]') AS listed FROM results_page_data WHERE http_status = 200)
)
WHERE slug IS NOT NULL
