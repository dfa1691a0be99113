SELECT if(slug = '', url, slug) AS slug, url, status, true AS is_valid
FROM list_season_matches
WHERE status = 'FullTime'
