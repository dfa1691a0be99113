SELECT fuente, left(trim(regexp_replace(partido_natural_key, '[^A-Za-z0-9_-]+', '-', 'g'), '-'), 150) AS file_name,
       kind, id, partido_natural_key, CASE WHEN kind = 'html' THEN md5(content) END AS html_md5
FROM raw_partido UNPIVOT (content FOR kind IN (raw_html AS 'html', payload_json AS 'json'))
QUALIFY row_number() OVER (PARTITION BY fuente, file_name, kind ORDER BY fetched_at DESC, id DESC) = 1
