WITH linking AS (
    SELECT 'cards' AS domain, card_id AS link_key, * FROM scd2_accounts
    UNION ALL SELECT 'savings_accounts', savings_account_id, * FROM scd2_accounts
)
SELECT domain, link_key, eff_from, a.id, a.seq, a.eff_to, a.is_current,
       a.account_id, a.name, a.address, a.email, a.phone_number,
       p.id AS child_id, p.seq AS child_seq, p.eff_to AS child_eff_to, p.is_current AS child_is_current,
       status, card_number, credit_used, monthly_limit, balance, interest_rate_percent
FROM linking a JOIN product_versions p USING (domain, link_key, eff_from)
