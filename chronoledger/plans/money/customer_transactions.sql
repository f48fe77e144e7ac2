WITH linking AS (
    SELECT 'cards' AS domain, card_id AS link_key, * FROM account_states
    UNION ALL SELECT 'savings_accounts', savings_account_id, * FROM account_states
)
SELECT a.id, account_id, row_number() OVER (PARTITION BY a.id ORDER BY t.ts, domain, t.seq) AS transaction_no,
       count(*) OVER (PARTITION BY a.id) AS transaction_count,
       domain, link_key, t.id AS child_id, t.seq, t.ts, amount
FROM value_transactions t JOIN product_records USING (domain, id) JOIN linking a USING (domain, link_key)
WHERE a.ts <= t.ts AND (a.next_ts IS NULL OR t.ts < a.next_ts)
