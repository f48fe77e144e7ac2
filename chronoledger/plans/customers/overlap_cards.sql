SELECT a.id, a.seq, address, a.card_id, p.id AS child_id, p.seq AS child_seq, credit_used, monthly_limit, status,
       greatest(a.eff_from, p.eff_from) AS eff_from, least(a.eff_to, p.eff_to) AS eff_to
FROM scd2_accounts a JOIN scd2_cards p ON p.card_id = nullif(a.card_id, '')
WHERE greatest(a.eff_from, p.eff_from) < least(a.eff_to, p.eff_to)
