-- The match dimension with the staged fields that it leaves out.
SELECT m.*, m.arbitro_principal_id AS arbitro_id, s.status, s.temporada_opta_id, s.arbitro_principal_nombre,
       s.arbitro_var_nombre
FROM dim_match m
JOIN stage_matches s ON s.partido_natural_key = m.slug
