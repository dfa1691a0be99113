-- Every element of each staged match's list of officials.
SELECT partido_natural_key, TRY_CAST(official ->> '$.role.id' AS INTEGER) AS role_id,
       official ->> '$.person.name' AS nombre
FROM (SELECT partido_natural_key, unnest(doc -> '$.match.persons_role[*]') AS official
      FROM stored_documents WHERE is_staged)
