WITH pieces AS (
    SELECT *, least(next_ts, end_ms) - greatest(ts, start_ms) AS held_ms
    FROM savings_states JOIN product_months USING (id)
    WHERE domain = 'savings_accounts' AND balance IS NOT NULL
)
SELECT id, month, sum(held_ms)::BIGINT AS covered_ms,
       sum(balance::HUGEINT * held_ms) / sum(held_ms) AS average_balance,
       sum(balance * coalesce(interest_rate_percent, 0) / 100 * held_ms / 31536000000) AS interest
FROM pieces WHERE held_ms > 0 GROUP BY id, month
