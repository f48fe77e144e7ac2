SELECT a.*, c.id AS card_record_id, c.ts AS card_ts, card_number, credit_used, monthly_limit, status
FROM scd1_accounts a JOIN scd1_cards c ON a.card_id = c.card_id
