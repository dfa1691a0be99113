-- Each match with a main referee, once for all rounds and once more if it lies in the first five.
SELECT *, unnest(if(jornada BETWEEN 1 AND 5, ['all', 'first five'], ['all'])) AS cut
FROM match_details
WHERE arbitro_id IS NOT NULL
