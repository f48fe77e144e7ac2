SELECT a.id, a.seq, address, a.savings_account_id, p.id AS child_id, p.seq AS child_seq,
       balance, interest_rate_percent, status,
       greatest(a.eff_from, p.eff_from) AS eff_from, least(a.eff_to, p.eff_to) AS eff_to
FROM scd2_accounts a JOIN scd2_savings p ON p.savings_account_id = nullif(a.savings_account_id, '')
WHERE greatest(a.eff_from, p.eff_from) < least(a.eff_to, p.eff_to)
