-- Every raw row, of any source, with its match document if it has one.
SELECT *, fuente = 'liga.example' AND payload_json IS NOT NULL AS is_staged, md5(partido_natural_key) AS partido_id,
       CASE WHEN json_valid(payload_json) THEN payload_json END -> '$.next_data.props.pageProps' AS doc
FROM raw_partido
