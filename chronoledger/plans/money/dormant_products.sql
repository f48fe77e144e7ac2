WITH last_moves AS (SELECT domain, id, max(ts) AS moved_ts FROM value_transactions GROUP BY ALL)
SELECT domain, id, coalesce(moved_ts, first_ts) AS idle_since_ts,
       ((SELECT max(ts) FROM product_versions) - coalesce(moved_ts, first_ts)) // 86400000 AS idle_days,
       value AS current_value
FROM product_versions JOIN product_records USING (domain, id) LEFT JOIN last_moves USING (domain, id)
WHERE is_current = 1 AND status = 'ACTIVE' AND idle_days >= 90
