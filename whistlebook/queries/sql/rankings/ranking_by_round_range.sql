SELECT * EXCLUDE (cut) FROM rankings_by_cut WHERE cut = 'first five'
