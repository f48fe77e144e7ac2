WITH owned AS (SELECT v.*, owner FROM product_versions v JOIN product_records USING (domain, id)),
     counted AS (
         SELECT m.owner, m.domain, m.ts, count(v.id) AS active_count
         FROM (SELECT DISTINCT owner, domain, ts FROM owned) m
         LEFT JOIN owned v ON v.owner = m.owner AND v.domain = m.domain AND v.status = 'ACTIVE'
                          AND v.ts <= m.ts AND m.ts < coalesce(v.next_ts, 9223372036854775807)
         GROUP BY ALL
     ),
     changes AS (
         SELECT * FROM counted
         QUALIFY active_count IS DISTINCT FROM lag(active_count) OVER (PARTITION BY owner, domain ORDER BY ts)
     )
SELECT owner, domain, ts AS from_ts, lead(ts) OVER (PARTITION BY owner, domain ORDER BY ts) AS to_ts, active_count
FROM changes QUALIFY active_count > 1
