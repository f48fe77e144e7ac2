-- Every row of the three logs, flattened.
WITH tagged AS (
    SELECT 'accounts' AS domain, * FROM account_log
    UNION ALL BY NAME SELECT 'cards' AS domain, * FROM card_log
    UNION ALL BY NAME SELECT 'savings_accounts' AS domain, * FROM savings_log
)
SELECT domain, seq, id, op, date_trunc('second', epoch_ms(ts)) AS dt,
       data.account_id AS data_account_id, data.address AS data_address, data.email AS data_email,
       data.name AS data_name, data.phone_number AS data_phone_number, data.card_id AS data_card_id,
       data.card_number AS data_card_number, data.credit_used AS data_credit_used,
       data.monthly_limit AS data_monthly_limit, data.savings_account_id AS data_savings_account_id,
       data.balance AS data_balance, data.interest_rate_percent AS data_interest_rate_percent,
       data.status AS data_status, "set".address AS set_address, "set".card_id AS set_card_id,
       "set".email AS set_email, "set".phone_number AS set_phone_number,
       "set".savings_account_id AS set_savings_account_id, "set".credit_used AS set_credit_used,
       "set".monthly_limit AS set_monthly_limit, "set".balance AS set_balance,
       "set".interest_rate_percent AS set_interest_rate_percent, "set".status AS set_status,
       ts, landed_at, data IS NOT NULL AS has_data, "set" IS NOT NULL AS has_set
FROM tagged
