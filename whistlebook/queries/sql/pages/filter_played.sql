SELECT * FROM list_round_matches WHERE status = 'FullTime'
