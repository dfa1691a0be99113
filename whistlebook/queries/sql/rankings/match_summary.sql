SELECT partido_id, temporada_id, slug, jornada, fecha, arbitro_principal_id, yellows + seconds + reds AS n_tarjetas,
       penalties AS n_penaltis, fouls AS n_faltas, minutos_primera, minutos_segunda, reviews AS n_eventos_var
FROM match_counts
