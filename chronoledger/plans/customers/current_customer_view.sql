SELECT a.id, account_id, name, a.card_id, a.savings_account_id,
       c.id AS card_record_id, credit_used, monthly_limit, c.status AS card_status,
       s.id AS savings_record_id, balance, s.status AS savings_status,
       coalesce(balance, 0) - coalesce(credit_used, 0) AS net_position
FROM scd1_accounts a
LEFT JOIN scd1_cards c ON c.card_id = nullif(a.card_id, '')
LEFT JOIN scd1_savings s ON s.savings_account_id = nullif(a.savings_account_id, '')
QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY c.id, s.id) = 1
