-- The states of all three domains with their validity bounds as text.
SELECT *,
       strftime(epoch_ms(ts), '%Y-%m-%d %H:%M:%S') AS eff_from,
       coalesce(strftime(epoch_ms(next_ts), '%Y-%m-%d %H:%M:%S'), '2999-12-31 00:00:00') AS eff_to,
       (next_ts IS NULL)::INTEGER AS is_current
FROM (SELECT 'accounts' AS domain, * FROM account_states
      UNION ALL BY NAME SELECT 'cards' AS domain, * FROM card_states
      UNION ALL BY NAME SELECT 'savings_accounts' AS domain, * FROM savings_states)
