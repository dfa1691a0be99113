SELECT arbitro_id, temporada_id, decisiones_var_con_impacto FROM referee_ranking
