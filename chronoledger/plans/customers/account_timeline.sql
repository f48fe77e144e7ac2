WITH cards AS (SELECT * FROM versions_by_key WHERE domain = 'cards'),
     savings AS (SELECT * FROM versions_by_key WHERE domain = 'savings_accounts'),
     moments AS (
         SELECT id, eff_from AS moment FROM scd2_accounts
         UNION SELECT a.id, c.eff_from FROM scd2_accounts a
               JOIN cards c ON c.key = a.card_id AND a.eff_from <= c.eff_from AND c.eff_from < a.eff_to
         UNION SELECT a.id, s.eff_from FROM scd2_accounts a
               JOIN savings s ON s.key = a.savings_account_id AND a.eff_from <= s.eff_from AND s.eff_from < a.eff_to
     )
SELECT a.id, moment AS eff_from, lead(moment, 1, '2999-12-31 00:00:00') OVER w AS eff_to,
       (lead(moment) OVER w IS NULL)::INTEGER AS is_current,
       a.account_id, a.name, a.address, a.email, a.phone_number, a.card_id, a.savings_account_id,
       c.id AS card_record_id, c.card_number, c.credit_used, c.monthly_limit, c.status AS card_status,
       s.id AS savings_record_id, s.balance, s.interest_rate_percent, s.status AS savings_status
FROM moments
JOIN scd2_accounts a ON a.id = moments.id AND a.eff_from <= moment AND moment < a.eff_to
LEFT JOIN cards c ON c.key = a.card_id AND c.eff_from <= moment AND moment < c.eff_to
LEFT JOIN savings s ON s.key = a.savings_account_id AND s.eff_from <= moment AND moment < s.eff_to
WINDOW w AS (PARTITION BY a.id ORDER BY moment)
