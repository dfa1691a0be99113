WITH tested AS (
    SELECT m.*, comment_pos, nullif(regexp_extract(content, '\(([^)]+)\)', 1), '') AS equipo_texto,
           coalesce(lower(home.nombre_canonico) LIKE '%' || lower(equipo_texto) || '%', false) AS fits_home,
           coalesce(lower(away.nombre_canonico) LIKE '%' || lower(equipo_texto) || '%', false) AS fits_away
    FROM dim_match m
    JOIN dim_team home ON home.equipo_id = equipo_local_id
    JOIN dim_team away ON away.equipo_id = equipo_visitante_id
    JOIN stage_comments ON partido_natural_key = m.slug AND kind_id = 6
)
SELECT partido_id, comment_pos, equipo_texto,
       if(fits_home, equipo_local_id, if(fits_away, equipo_visitante_id, NULL)) AS equipo_id,
       fits_home AND fits_away AS is_ambiguous
FROM tested
