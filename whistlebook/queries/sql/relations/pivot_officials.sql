SELECT partido_natural_key,
       max(nombre) FILTER (role_id = 5) AS arbitro_principal_nombre,
       max(nombre) FILTER (role_id = 9) AS arbitro_var_nombre
FROM scan_raw
LEFT JOIN match_officials USING (partido_natural_key)
GROUP BY ALL
