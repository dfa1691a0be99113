SELECT arbitro_id, temporada_id, nombre_canonico, temporada_etiqueta, tipo_decision_revisada, total_modifica,
       total_confirma
FROM referee_profile
JOIN referee_var_breakdown USING (arbitro_id, temporada_id)
