SELECT a.* RENAME (status AS card_status), s.id AS savings_record_id, s.ts AS savings_ts,
       balance, interest_rate_percent, s.status AS savings_status
FROM current_account_cards a JOIN scd1_savings s ON a.savings_account_id = s.savings_account_id
