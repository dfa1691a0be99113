-- Match pages and results pages as one relation, each delivery once.
SELECT DISTINCT 'match' AS origin, seq, html FROM match_responses
UNION ALL
SELECT DISTINCT 'results', page_seq, html FROM result_pages
