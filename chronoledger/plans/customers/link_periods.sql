WITH changes AS (
    SELECT * FROM link_settings
    QUALIFY link_key IS DISTINCT FROM lag(link_key) OVER (PARTITION BY domain, id ORDER BY ts, seq)
)
SELECT domain, seq, id, link_key, ts AS from_ts, lead(ts) OVER w AS to_ts,
       CASE lead(link_key) OVER w = '' WHEN true THEN 'unlinked' WHEN false THEN 'replaced' END AS ended_by
FROM changes
WINDOW w AS (PARTITION BY domain, id ORDER BY ts, seq)
QUALIFY link_key <> ''
