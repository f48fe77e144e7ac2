WITH days AS (
    SELECT unnest(generate_series(epoch_ms(min(ts))::DATE, epoch_ms(max(ts))::DATE, INTERVAL 1 DAY))::DATE AS day
    FROM product_versions
)
SELECT day, coalesce(sum(balance), 0)::BIGINT AS total_balance,
       coalesce(sum(credit_used), 0)::BIGINT AS total_credit_used,
       count(*) FILTER (status = 'ACTIVE' AND domain = 'savings_accounts') AS active_savings,
       count(*) FILTER (status = 'ACTIVE' AND domain = 'cards') AS active_cards
FROM days JOIN product_versions
  ON epoch_ms(ts)::DATE <= day AND day < coalesce(epoch_ms(next_ts)::DATE, DATE '9999-12-31')
GROUP BY day
