SELECT partido_id, lado, fouls AS text_fouls,
       TRY_CAST(doc ->> printf('$.data.stats.%s.fk_foul_lost', if(lado = 'local', 'home', 'away')) AS INTEGER)
           AS panel_fouls,
       TRY_CAST(doc ->> printf('$.data.stats.%s.fk_foul_won', if(lado = 'local', 'away', 'home')) AS INTEGER)
           AS rival_fouls_won,
       fouls - panel_fouls AS difference, panel_fouls = rival_fouls_won AS is_mirrored
FROM match_sides
JOIN stored_documents USING (partido_id)
WHERE is_staged AND equipo_id IS NOT NULL AND rival_id IS NOT NULL
