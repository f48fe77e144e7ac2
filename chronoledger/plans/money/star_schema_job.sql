WITH products AS (
    SELECT 'cards' AS domain, id, seq, ts, card_id AS link_key, status, credit_used AS value,
           to_json((card_id, card_number, monthly_limit, status))::VARCHAR AS described
    FROM card_states
    UNION ALL
    SELECT 'savings_accounts', id, seq, ts, savings_account_id, status, balance,
           to_json((savings_account_id, interest_rate_percent, status))::VARCHAR
    FROM savings_states
), marked AS (
    SELECT *, value - lag(value) OVER w AS amount,
           IF(described = lag(described) OVER w, NULL, seq) AS starts
    FROM products WINDOW w AS (PARTITION BY domain, id ORDER BY ts, seq)
), facts AS (
    SELECT *, last_value(starts IGNORE NULLS) OVER (PARTITION BY domain, id ORDER BY ts, seq) AS product_seq
    FROM marked QUALIFY amount <> 0
), account_starts AS (
    SELECT *, [account_id, name, address, email, phone_number, card_id, savings_account_id] AS described
    FROM account_states
    QUALIFY described IS DISTINCT FROM lag(described) OVER (PARTITION BY id ORDER BY ts, seq)
), account_rows AS (
    SELECT *, lead(ts) OVER (PARTITION BY id ORDER BY ts, seq) AS until FROM account_starts
)
SELECT domain, f.seq, f.id, f.ts, amount, product_seq, status, a.seq AS account_seq, account_id, address
FROM facts f LEFT JOIN account_rows a
    ON nullif(link_key, '') = IF(domain = 'cards', card_id, savings_account_id)
   AND a.ts <= f.ts AND (until IS NULL OR f.ts < until)
QUALIFY row_number() OVER (PARTITION BY domain, f.seq ORDER BY a.id) = 1
