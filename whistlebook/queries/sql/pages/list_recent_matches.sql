SELECT m.*
FROM list_rounds r
JOIN filter_played m ON m.competition = r.competition AND m.season = r.season AND m.jornada = r.week
WHERE r.round_date BETWEEN TIMESTAMPTZ '2026-04-06 00:00:00+00' AND TIMESTAMPTZ '2026-04-20 00:00:00+00'
