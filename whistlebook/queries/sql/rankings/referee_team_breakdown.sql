SELECT * EXCLUDE (cut) FROM team_breakdowns_by_cut WHERE cut = 'all'
