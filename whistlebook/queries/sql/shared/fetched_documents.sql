-- Every raw record of the response log with its match document, marking the latest record of each key.
SELECT *, payload_json -> '$.next_data.props.pageProps' AS doc, doc ->> '$.match.status' AS status,
       row_number() OVER (PARTITION BY partido_natural_key ORDER BY fetched_at DESC, seq DESC) = 1 AS is_latest
FROM build_raw_records
