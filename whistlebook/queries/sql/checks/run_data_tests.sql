SELECT test_name, relation_name, column_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS failures, count(n) = 0 AS passed
FROM data_test_rules
LEFT JOIN (
    SELECT 'not_null' AS test_name, relation_name, column_name, n_rows AS n FROM check_not_null
    UNION ALL SELECT 'unique', relation_name, column_name, 1 FROM check_unique
    UNION ALL SELECT 'relationships', relation_name, column_name, n_rows FROM check_relationships
    UNION ALL SELECT 'accepted_values', relation_name, column_name, 1 FROM check_accepted_values
) USING (test_name, relation_name, column_name)
GROUP BY ALL
