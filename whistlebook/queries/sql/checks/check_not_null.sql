SELECT relation_name, column_name, owner_id, count(*) AS n_rows FROM tested_values WHERE value IS NULL GROUP BY ALL
