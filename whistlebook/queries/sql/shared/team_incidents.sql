-- Everything that counts for a team in a match, by kind.
SELECT partido_id, equipo_id, tipo AS kind FROM fact_cards WHERE equipo_id IS NOT NULL
UNION ALL SELECT partido_id, equipo_a_favor_id, 'for' FROM fact_penalties
UNION ALL SELECT partido_id, equipo_en_contra_id, 'against' FROM fact_penalties
UNION ALL SELECT partido_id, equipo_id, 'foul' FROM attribute_fouls WHERE equipo_id IS NOT NULL
