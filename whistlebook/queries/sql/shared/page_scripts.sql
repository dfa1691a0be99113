-- The script elements of each page outside HTML comments, with their id and type.
WITH elements AS (
    SELECT origin, seq, unnest(found) AS element, generate_subscripts(found, 1) AS place
    FROM (
        SELECT origin, seq,
               regexp_extract_all(html, $$(?is)<!--.*?-->|<script\b(?:"[^"]*"|'[^']*'|[^'">])*>.*?</script\s*>$$)
                   AS found
        FROM fetched_pages
    )
), parts AS (
    SELECT origin, seq, place,
           regexp_extract(element, $$(?is)^<script((?:"[^"]*"|'[^']*'|[^'">])*)>(.*)</script\s*>$$, ['tag', 'body'])
               AS part
    FROM elements
    WHERE NOT starts_with(element, '<!--')
)
SELECT origin, seq, place, part.body AS body,
       trim(regexp_extract(part.tag, $$(?i)\sid\s*=\s*("[^"]*"|'[^']*'|\S+)$$, 1), $$"'$$) AS script_id,
       trim(regexp_extract(part.tag, $$(?i)\stype\s*=\s*("[^"]*"|'[^']*'|\S+)$$, 1), $$"'$$) AS script_type
FROM parts
