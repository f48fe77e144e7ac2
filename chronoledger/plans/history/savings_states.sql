-- The state of a savings account after each of its distinct events.
SELECT id, seq, ts, lead(ts) OVER w AS next_ts,
       first_value(data.savings_account_id) OVER w AS savings_account_id,
       coalesce(last_value("set".balance IGNORE NULLS) OVER w, first_value(data.balance) OVER w) AS balance,
       coalesce(last_value("set".interest_rate_percent IGNORE NULLS) OVER w,
                first_value(data.interest_rate_percent) OVER w) AS interest_rate_percent,
       coalesce(last_value("set".status IGNORE NULLS) OVER w, first_value(data.status) OVER w) AS status
FROM (SELECT DISTINCT * FROM savings_log WHERE id IS NOT NULL AND ts IS NOT NULL)
WINDOW w AS (PARTITION BY id ORDER BY ts, seq)
