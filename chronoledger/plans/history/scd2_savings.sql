SELECT id, seq, ts, eff_from, eff_to, is_current, savings_account_id, balance, interest_rate_percent, status
FROM all_versions WHERE domain = 'savings_accounts'
