WITH refereed AS (
    SELECT seq, temporada_opta_id, max(official ->> '$.person.name') AS arbitro_principal_nombre
    FROM (
        SELECT seq, doc ->> '$.match.season.opta_id' AS temporada_opta_id,
               unnest(doc -> '$.match.persons_role[*]') AS official
        FROM fetched_documents
        WHERE is_latest
    )
    WHERE TRY_CAST(official ->> '$.role.id' AS INTEGER) = 5
    GROUP BY ALL
)
SELECT arbitro_principal_nombre, temporada_opta_id, count(DISTINCT seq) AS partidos_dirigidos,
       count(*) FILTER (kind_id = 10) AS total_amarillas, count(*) FILTER (kind_id = 11) AS total_segundas_amarillas,
       count(*) FILTER (kind_id = 12) AS total_rojas_directas,
       count(*) FILTER (collection = 'var' AND decision = 'cancelled') AS decisiones_var_con_impacto
FROM refereed
LEFT JOIN fetched_events USING (seq)
WHERE arbitro_principal_nombre IS NOT NULL AND temporada_opta_id IS NOT NULL
GROUP BY ALL
