WITH first_load AS (
    WITH card_log AS (SELECT * FROM card_log WHERE landed_at < '2024-11-01 00:00:00+00')
    SELECT * FROM {scd1_cards}
)
SELECT stored.*, CASE WHEN first_load.id IS NULL THEN 'inserted'
                      WHEN first_load IS DISTINCT FROM stored THEN 'updated' ELSE 'unchanged' END AS change_type
FROM scd1_cards stored LEFT JOIN first_load ON first_load.id = stored.id
