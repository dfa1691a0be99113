SELECT f.partido_id, f.comment_pos, equipo_id, c.time AS minuto, period,
       (SELECT arg_max(nombre, length(nombre))
        FROM lineup_names l
        WHERE l.partido_id = f.partido_id AND list_name <> 'staff' AND nombre <> ''
          AND ends_with(rtrim(regexp_extract(c.content, '^([^(]*)\(', 1), ' '), nombre)) AS jugador_nombre
FROM attribute_fouls f
JOIN stage_comments c ON md5(c.partido_natural_key) = f.partido_id AND c.comment_pos = f.comment_pos
