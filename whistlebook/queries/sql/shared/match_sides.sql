-- Each side of each match, with its team's goals, cards, penalties and fouls there.
WITH sides AS (
    SELECT *, unnest(['local', 'visitante']) AS lado, unnest([equipo_local_id, equipo_visitante_id]) AS equipo_id,
           unnest([equipo_visitante_id, equipo_local_id]) AS rival_id,
           status = 'FullTime' AND arbitro_id IS NOT NULL AND equipo_local_id <> equipo_visitante_id AS is_meeting
    FROM match_details
), tallies AS (
    SELECT partido_id, equipo_id, histogram(kind) AS n FROM team_incidents GROUP BY ALL
)
SELECT s.*, CAST(ifnull(n['amarilla'], 0) AS BIGINT) AS yellows,
       CAST(list_sum([0, n['amarilla'], n['segunda_amarilla'], n['roja_directa']]) AS BIGINT) AS cards,
       ifnull(n['for'], 0) AS penalties_for, ifnull(n['against'], 0) AS penalties_against,
       CAST(ifnull(n['foul'], 0) AS BIGINT) AS fouls,
       (SELECT count(*) FILTER (kind_id IN (1, 2) AND e.equipo_id = s.equipo_id
                                OR kind_id = 3 AND e.equipo_id = s.rival_id)
        FROM match_events e
        WHERE e.partido_id = s.partido_id AND kind_collection = 'goal') AS goals
FROM sides s
LEFT JOIN tallies USING (partido_id, equipo_id)
