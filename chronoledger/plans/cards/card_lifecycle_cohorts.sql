WITH lives AS (
    SELECT min(ts) AS opened_ts, min(ts) FILTER (status = 'ACTIVE') AS activated_ts,
           min(ts) FILTER (status = 'CLOSED') AS closed_ts
    FROM card_states GROUP BY id
)
SELECT date_trunc('month', epoch_ms(opened_ts))::DATE AS month, count(*) AS opened,
       count(activated_ts) AS activated, count(closed_ts) AS closed,
       count(*) FILTER (closed_ts - opened_ts <= 90 * 86400000::BIGINT) AS closed_in_90_days,
       median((activated_ts - opened_ts)::DOUBLE) AS median_activation_ms
FROM lives GROUP BY month
