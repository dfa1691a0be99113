-- What each week's batch does to each key, and the row that it leaves. Ids are left out, since new ones are arbitrary.
WITH offered AS (
    SELECT CAST(date_trunc('week', make_timestamp(epoch_us(fetched_at))) AS DATE) AS week_start, *
    FROM build_raw_records
    QUALIFY row_number() OVER (PARTITION BY week_start, partido_natural_key ORDER BY fetched_at DESC, seq DESC) = 1
), compared AS (
    SELECT o.week_start, partido_natural_key, o.seq,
           CASE WHEN g.fetched_at > o.fetched_at THEN 'ignored_late'
                WHEN g.id IS NULL AND week_start = min(week_start) OVER (PARTITION BY partido_natural_key)
                THEN 'inserted'
                ELSE 'replaced' END AS effect,
           {'at': o.fetched_at, 'html': o.raw_html, 'payload': o.payload_json} AS offer,
           {'at': g.fetched_at, 'html': g.raw_html, 'payload': g.payload_json} AS given
    FROM offered o
    LEFT JOIN raw_partido g USING (fuente, partido_natural_key)
)
SELECT week_start, partido_natural_key, seq, effect, held['at'] AS fetched_at, md5(held.html) AS html_md5,
       held.payload IS NOT NULL AS has_payload
FROM (SELECT *, if(effect = 'ignored_late', given, offer) AS held FROM compared)
