WITH codes AS (
    SELECT federation_code, md5(first(feed_team_id ORDER BY captured_at DESC, feed_team_id DESC)) AS equipo_id
    FROM team_aliases
    WHERE feed_team_id IS NOT NULL
    GROUP BY ALL
), fits AS (
    SELECT partido_id, report_id, published_at
    FROM match_reports
    JOIN codes home ON home.federation_code = home_code
    JOIN codes away ON away.federation_code = away_code
    JOIN dim_match ON fecha = match_date AND equipo_local_id = home.equipo_id AND equipo_visitante_id = away.equipo_id
)
SELECT partido_id, first(report_id ORDER BY published_at, report_id) AS report_id,
       if(count(report_id) > 0, 'linked', 'no_report') AS link_status
FROM dim_match
LEFT JOIN fits USING (partido_id)
GROUP BY partido_id
UNION ALL
SELECT DISTINCT NULL, report_id, 'no_match' FROM match_reports ANTI JOIN fits USING (report_id)
