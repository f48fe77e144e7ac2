WITH earlier AS (
    WITH card_log AS (SELECT * FROM card_log WHERE landed_at < '2024-12-01 00:00:00+00'),
         savings_log AS (SELECT * FROM savings_log WHERE landed_at < '2024-12-01 00:00:00+00')
    SELECT * FROM {daily_transaction_totals}
)
SELECT domain, day, coalesce(later.transactions, 0) AS transactions,
       coalesce(later.increases, 0) AS increases, coalesce(later.decreases, 0) AS decreases,
       CASE WHEN earlier.transactions IS NULL THEN 'inserted' WHEN later.transactions IS NULL THEN 'deleted'
            WHEN later IS DISTINCT FROM earlier THEN 'updated' ELSE 'unchanged' END AS change_type
FROM daily_transaction_totals later FULL JOIN earlier USING (domain, day)
