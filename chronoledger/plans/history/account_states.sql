-- The state of an account after each of its distinct events.
SELECT id, seq, ts, lead(ts) OVER w AS next_ts,
       first_value(data.account_id) OVER w AS account_id,
       first_value(data.name) OVER w AS name,
       coalesce(last_value("set".address IGNORE NULLS) OVER w, first_value(data.address) OVER w) AS address,
       coalesce(last_value("set".email IGNORE NULLS) OVER w, first_value(data.email) OVER w) AS email,
       coalesce(last_value("set".phone_number IGNORE NULLS) OVER w,
                first_value(data.phone_number) OVER w) AS phone_number,
       last_value("set".card_id IGNORE NULLS) OVER w AS card_id,
       last_value("set".savings_account_id IGNORE NULLS) OVER w AS savings_account_id
FROM (SELECT DISTINCT * FROM account_log WHERE id IS NOT NULL AND ts IS NOT NULL)
WINDOW w AS (PARTITION BY id ORDER BY ts, seq)
