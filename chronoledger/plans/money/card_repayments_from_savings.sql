WITH falls AS (SELECT * FROM value_transactions JOIN product_records USING (domain, id) WHERE amount < 0)
SELECT c.seq AS card_seq, owner, c.ts AS card_ts, s.seq AS savings_seq, s.ts AS savings_ts, -amount AS repaid
FROM falls c JOIN falls s USING (owner, amount)
WHERE c.domain = 'cards' AND s.domain = 'savings_accounts' AND abs(c.ts - s.ts) <= 60000
QUALIFY row_number() OVER (PARTITION BY c.seq ORDER BY abs(c.ts - s.ts), s.seq) = 1
