SELECT temporada_id, stratum, partido_id, slug, source_url,
       count(*) OVER (PARTITION BY temporada_id, stratum) AS stratum_size
FROM (
    SELECT *, unnest(['sending_off', 'penalty', 'review', 'plain']) AS stratum,
           unnest([seconds + reds > 0, penalties > 0, reviews > 0, seconds + reds + penalties + reviews = 0]) AS belongs
    FROM match_counts
)
JOIN scan_raw ON partido_natural_key = slug
WHERE belongs AND temporada_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY temporada_id, stratum ORDER BY partido_id) <= 10
