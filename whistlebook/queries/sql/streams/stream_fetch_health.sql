SELECT to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start, count(*) AS n_responses,
       count(*) FILTER (http_status IS NULL) AS n_network_failures,
       count(*) FILTER (http_status <> 200) AS n_http_errors,
       count(*) FILTER (extraction_method = 'next_data') AS n_next_data,
       count(*) FILTER (extraction_method = 'other_json_scripts') AS n_other_json,
       count(*) FILTER (http_status = 200 AND extraction_method IS NULL) AS n_no_json
FROM build_raw_records
GROUP BY ALL
