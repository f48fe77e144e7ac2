-- Every account event that sets a link, once for each product that it sets.
SELECT 'cards' AS domain, id, seq, ts, set_card_id AS link_key
FROM log_events WHERE domain = 'accounts' AND set_card_id IS NOT NULL
UNION ALL
SELECT 'savings_accounts', id, seq, ts, set_savings_account_id
FROM log_events WHERE domain = 'accounts' AND set_savings_account_id IS NOT NULL
