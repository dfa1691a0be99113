SELECT p.arbitro_id, p.temporada_id, p.nombre_canonico, p.temporada_etiqueta, t.equipo_id, t.nombre_canonico AS equipo,
       b.* EXCLUDE (arbitro_id, temporada_id, equipo_id)
FROM referee_profile p
JOIN referee_team_breakdown b USING (arbitro_id, temporada_id)
JOIN dim_team t USING (equipo_id)
