WITH first_load AS (
    WITH savings_log AS (SELECT * FROM savings_log WHERE landed_at < '2024-11-01 00:00:00+00')
    SELECT * FROM {scd2_savings}
)
SELECT stored.*, CASE WHEN first_load.id IS NULL THEN 'inserted'
                      WHEN first_load IS DISTINCT FROM stored THEN 'updated' ELSE 'unchanged' END AS change_type
FROM scd2_savings stored LEFT JOIN first_load ON first_load.seq = stored.seq
