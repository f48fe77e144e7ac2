WITH earlier AS (
    WITH account_log AS (SELECT * FROM account_log WHERE landed_at < '2024-12-01 00:00:00+00'),
         card_log AS (SELECT * FROM card_log WHERE landed_at < '2024-12-01 00:00:00+00'),
         savings_log AS (SELECT * FROM savings_log WHERE landed_at < '2024-12-01 00:00:00+00')
    SELECT * FROM {money_timeline}
)
SELECT *, 'inserted' AS change_type FROM money_timeline ANTI JOIN earlier USING (id, from_second)
UNION ALL SELECT *, 'deleted' FROM earlier ANTI JOIN money_timeline USING (id, from_second)
UNION ALL SELECT later.*, 'updated' FROM money_timeline later JOIN earlier USING (id, from_second)
          WHERE later IS DISTINCT FROM earlier
