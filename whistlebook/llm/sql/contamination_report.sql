WITH items AS (
    SELECT coalesce(item_id::VARCHAR, '') AS item_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM benchmark
), windows AS (
    SELECT item_id, least(len(words), 10) AS width,
        unnest([array_to_string(words[place:place + 9], ' ') FOR place IN range(1, greatest(len(words) - 8, 2))]) AS run
    FROM items
    WHERE len(words) > 0
), split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM documents
), ahead AS (
    SELECT doc_id, place,
        list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
), runs AS (
    SELECT doc_id, place, width, array_to_string(words[1:width], ' ') AS run
    FROM ahead, (SELECT DISTINCT width FROM windows)
), hits AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, list_sort(list(DISTINCT item_id)) AS item_ids
    FROM (SELECT doc_id, item_id, unnest(range(place, place + width)) AS hit FROM runs JOIN windows USING (width, run))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, item_ids IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (doc_id)
