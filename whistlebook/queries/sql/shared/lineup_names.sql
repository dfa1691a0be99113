-- Every name in each staged match's line-ups, with its side and the list it is in.
SELECT partido_id, lado, list_name, unnest(json_extract_string(names, '$[*]')) AS nombre
FROM (
    SELECT partido_id, lado, list_name, doc -> ('$.data.lineups.' || side || '.' || list_name) AS names
    FROM (
        SELECT *, unnest(['starts', 'subs', 'staff']) AS list_name
        FROM (SELECT *, unnest(['home', 'away']) AS side, unnest(['local', 'visitante']) AS lado FROM stored_documents)
        WHERE is_staged
    )
)
