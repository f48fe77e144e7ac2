SELECT id, seq, ts, eff_from, eff_to, is_current, card_id, card_number, credit_used, monthly_limit, status
FROM all_versions WHERE domain = 'cards'
