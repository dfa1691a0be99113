-- How often each name is given as main or as video referee.
SELECT nombre_canonico, count(*) AS n_mentions
FROM (SELECT unnest([arbitro_principal_nombre, arbitro_var_nombre]) AS nombre_canonico FROM pivot_officials)
WHERE nombre_canonico IS NOT NULL
GROUP BY ALL
