WITH closes AS (
    SELECT *, epoch_us(landed_at) < end_ms * 1000 AS in_time
    FROM log_events JOIN product_months USING (domain, id)
    WHERE domain = 'savings_accounts' AND ts < end_ms
)
SELECT id, month,
       coalesce(last(set_balance ORDER BY ts, seq) FILTER (in_time AND set_balance IS NOT NULL),
                first(data_balance ORDER BY ts, seq) FILTER (in_time)) AS reported_balance,
       coalesce(last(set_balance ORDER BY ts, seq) FILTER (set_balance IS NOT NULL),
                first(data_balance ORDER BY ts, seq)) AS restated_balance,
       count(*) FILTER (NOT in_time) AS late_events
FROM closes GROUP BY id, month HAVING reported_balance IS DISTINCT FROM restated_balance
