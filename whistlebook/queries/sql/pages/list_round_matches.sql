SELECT competition, season, jornada, slug, url, status FROM listed_matches WHERE is_latest
