-- The warehouse's 61 rules.
SELECT test_name, relation_name, unnest(string_split(column_names, ' ')) AS column_name
FROM (VALUES
    ('not_null', 'raw_partido', 'partido_natural_key'),
    ('not_null', 'equipo', 'equipo_id nombre_canonico'),
    ('not_null', 'arbitro', 'arbitro_id nombre_canonico'),
    ('not_null', 'jugador', 'jugador_id nombre_canonico'),
    ('not_null', 'temporada', 'temporada_id etiqueta'),
    ('not_null', 'partido', 'partido_id temporada_id jornada equipo_local_id equipo_visitante_id'),
    ('not_null', 'tarjeta', 'tarjeta_id feed_event_id partido_id tipo minuto'),
    ('not_null', 'penalti', 'penalti_id feed_event_id partido_id equipo_a_favor_id equipo_en_contra_id minuto'),
    ('not_null', 'evento_var', 'evento_var_id feed_event_id partido_id tipo_decision_revisada resultado'),
    ('not_null', 'anadido_partido', 'partido_id'),
    ('not_null', 'faltas_equipo_partido', 'partido_id equipo_id n_faltas'),
    ('unique', 'equipo', 'equipo_id nombre_canonico'),
    ('unique', 'arbitro', 'arbitro_id nombre_canonico'),
    ('unique', 'jugador', 'jugador_id nombre_canonico'),
    ('unique', 'temporada', 'temporada_id etiqueta'),
    ('unique', 'partido', 'partido_id temporada_id,jornada,equipo_local_id,equipo_visitante_id'),
    ('unique', 'tarjeta', 'tarjeta_id feed_event_id'),
    ('unique', 'penalti', 'penalti_id feed_event_id'),
    ('unique', 'evento_var', 'evento_var_id feed_event_id'),
    ('unique', 'anadido_partido', 'partido_id'),
    ('unique', 'faltas_equipo_partido', 'partido_id,equipo_id'),
    ('relationships', 'partido', 'temporada_id equipo_local_id equipo_visitante_id'),
    ('relationships', 'tarjeta', 'partido_id'),
    ('relationships', 'penalti', 'partido_id'),
    ('relationships', 'evento_var', 'partido_id'),
    ('accepted_values', 'tarjeta', 'tipo'),
    ('accepted_values', 'evento_var', 'tipo_decision_revisada resultado')
) AS listed(test_name, relation_name, column_names)
