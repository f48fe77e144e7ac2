-- Every month of every product record, from its first event through its log's latest.
WITH spans AS (
    SELECT domain, id, date_trunc('month', epoch_ms(min(ts))) AS first_month,
           date_trunc('month', epoch_ms(max(max(ts)) OVER (PARTITION BY domain))) AS last_month
    FROM product_versions GROUP BY domain, id
)
SELECT domain, id, start::DATE AS month, epoch_ms(start) AS start_ms, epoch_ms(start + INTERVAL 1 MONTH) AS end_ms
FROM (SELECT *, unnest(generate_series(first_month, last_month, INTERVAL 1 MONTH)) AS start FROM spans)
