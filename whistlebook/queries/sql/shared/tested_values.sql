-- Every value of every column that must not be null, as text, with the id of the row's match or entity.
SELECT 'raw_partido' AS relation_name, CAST(id AS VARCHAR) AS owner_id, 'partido_natural_key' AS column_name,
       partido_natural_key AS value
FROM raw_partido
UNION ALL
SELECT 'equipo', equipo_id, unnest(['equipo_id', 'nombre_canonico']), unnest([equipo_id, nombre_canonico]) FROM dim_team
UNION ALL
SELECT 'arbitro', arbitro_id, unnest(['arbitro_id', 'nombre_canonico']), unnest([arbitro_id, nombre_canonico])
FROM dim_referee
UNION ALL
SELECT 'jugador', jugador_id, unnest(['jugador_id', 'nombre_canonico']), unnest([jugador_id, nombre_canonico])
FROM dim_player
UNION ALL
SELECT 'temporada', temporada_id, unnest(['temporada_id', 'etiqueta']), unnest([temporada_id, etiqueta]) FROM dim_season
UNION ALL
SELECT relation_name, fields ->> 'partido_id', column_name, fields ->> column_name
FROM (
    SELECT 'partido' AS relation_name, to_json(t) AS fields,
           unnest(['partido_id', 'temporada_id', 'jornada', 'equipo_local_id', 'equipo_visitante_id']) AS column_name
    FROM dim_match t
    UNION ALL
    SELECT 'tarjeta', to_json(t), unnest(['tarjeta_id', 'feed_event_id', 'partido_id', 'tipo', 'minuto'])
    FROM fact_cards t
    UNION ALL
    SELECT 'penalti', to_json(t),
           unnest(['penalti_id', 'feed_event_id', 'partido_id', 'equipo_a_favor_id', 'equipo_en_contra_id', 'minuto'])
    FROM fact_penalties t
    UNION ALL
    SELECT 'evento_var', to_json(t),
           unnest(['evento_var_id', 'feed_event_id', 'partido_id', 'tipo_decision_revisada', 'resultado'])
    FROM fact_var_reviews t
    UNION ALL
    SELECT 'anadido_partido', to_json(t), 'partido_id' FROM fact_added_time t
    UNION ALL
    SELECT 'faltas_equipo_partido', to_json(t), unnest(['partido_id', 'equipo_id', 'n_faltas']) FROM fact_fouls t
)
