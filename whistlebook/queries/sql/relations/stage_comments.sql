SELECT partido_natural_key, CAST(place - 1 AS INTEGER) AS comment_pos,
       TRY_CAST(c ->> '$.match_comment_kind.id' AS INTEGER) AS kind_id, c ->> '$.content' AS content,
       TRY_CAST(c ->> '$.time' AS INTEGER) AS time, c ->> '$.period' AS period
FROM (
    SELECT partido_natural_key, unnest(feed) AS c, generate_subscripts(feed, 1) AS place
    FROM (SELECT partido_natural_key, doc -> '$.data.comments[*]' AS feed FROM stored_documents WHERE is_staged)
)
