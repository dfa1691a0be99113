SELECT * EXCLUDE (job, payload_json) FROM raw_after_job WHERE job = 'manifest'
