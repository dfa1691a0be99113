SELECT competition, season, TRY_CAST(listed ->> '$.id' AS BIGINT) AS round_id,
       TRY_CAST(listed ->> '$.week' AS INTEGER) AS week, TRY_CAST(listed ->> '$.date' AS TIMESTAMPTZ) AS round_date
FROM (
    SELECT competition, season, unnest(data -> '$.gameweekList[*]') AS listed
    FROM results_page_data
    WHERE week = 1 AND is_latest
)
