SELECT id, seq, ts, eff_from, eff_to, is_current,
       account_id, name, address, email, phone_number, card_id, savings_account_id
FROM all_versions WHERE domain = 'accounts'
