SELECT partido_id, report_id, feed_name, report_name,
       CASE WHEN ifnull(len(words[1]), 0) = 0 OR ifnull(len(words[2]), 0) = 0 THEN 'missing'
            WHEN words[1] = words[2] THEN 'same' ELSE 'different' END AS verdict
FROM (
    SELECT partido_id, report_id, arbitro_principal_nombre AS feed_name, referee AS report_name,
           [list_sort(regexp_extract_all(translate(lower(given), 'áéíóúüñ', 'aeiouun'), '[^ ,]+'))
            FOR given IN [arbitro_principal_nombre, referee]] AS words
    FROM link_match_reports
    JOIN match_details USING (partido_id)
    JOIN (SELECT DISTINCT report_id, referee FROM match_reports) USING (report_id)
)
