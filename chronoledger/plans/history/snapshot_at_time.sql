SELECT domain, id, seq, eff_from, eff_to, account_id, name, address, email, phone_number, card_id,
       savings_account_id, card_number, credit_used, monthly_limit, balance, interest_rate_percent, status
FROM all_versions
WHERE eff_from <= '2024-07-01 00:00:00' AND eff_to > '2024-07-01 00:00:00'
