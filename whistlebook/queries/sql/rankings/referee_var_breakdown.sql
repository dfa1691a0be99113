SELECT * EXCLUDE (cut) FROM var_breakdowns_by_cut WHERE cut = 'all'
