WITH cards AS (
    SELECT arbitro_principal_id AS arbitro_id, temporada_id, tipo, n_reviews, is_effective
    FROM effective_cards
    JOIN dim_match USING (partido_id)
), listed AS (
    SELECT arbitro_id, temporada_id, nombre_canonico, partidos_dirigidos,
           unnest(['amarilla', 'segunda_amarilla', 'roja_directa']) AS tipo
    FROM referee_ranking
)
SELECT *, CAST(round(CAST(n_effective / partidos_dirigidos AS DECIMAL(28, 12)), 2) AS DOUBLE) AS tasa_efectiva
FROM (
    SELECT listed.*, count(is_effective) AS n_shown, count(*) FILTER (n_reviews > 0) AS n_reviewed,
           count(*) FILTER (NOT is_effective) AS n_revoked, count(*) FILTER (is_effective) AS n_effective
    FROM listed
    LEFT JOIN cards USING (arbitro_id, temporada_id, tipo)
    GROUP BY ALL
)
