SELECT request_id, a.id, a.address, a.card_id, a.savings_account_id,
       c.credit_used, c.monthly_limit, c.status AS card_status, s.balance, s.interest_rate_percent
FROM (SELECT *, strftime(as_of AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS moment FROM state_requests) r
LEFT JOIN versions_by_key a
       ON a.domain = 'accounts' AND a.key = r.account_id AND a.eff_from <= moment AND moment < a.eff_to
LEFT JOIN versions_by_key c
       ON c.domain = 'cards' AND c.key = a.card_id AND c.eff_from <= moment AND moment < c.eff_to
LEFT JOIN versions_by_key s
       ON s.domain = 'savings_accounts' AND s.key = a.savings_account_id AND s.eff_from <= moment AND moment < s.eff_to
