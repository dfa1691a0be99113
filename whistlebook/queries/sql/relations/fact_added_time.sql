SELECT md5(partido_natural_key) AS partido_id,
       max(if(period = 'FirstHalf', announced, NULL)) AS minutos_primera,
       max(if(period = 'SecondHalf', announced, NULL)) AS minutos_segunda
FROM (SELECT *, TRY_CAST(regexp_extract(content, '([0-9]+)\s+minuto', 1) AS INTEGER) AS announced FROM stage_comments)
WHERE kind_id = 31
GROUP BY ALL
