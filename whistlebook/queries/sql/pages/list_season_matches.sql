SELECT m.*
FROM list_rounds r
JOIN list_round_matches m ON m.competition = r.competition AND m.season = r.season AND m.jornada = r.week
