-- The state of a card after each of its distinct events.
SELECT id, seq, ts, lead(ts) OVER w AS next_ts,
       first_value(data.card_id) OVER w AS card_id,
       first_value(data.card_number) OVER w AS card_number,
       coalesce(last_value("set".credit_used IGNORE NULLS) OVER w,
                first_value(data.credit_used) OVER w) AS credit_used,
       coalesce(last_value("set".monthly_limit IGNORE NULLS) OVER w,
                first_value(data.monthly_limit) OVER w) AS monthly_limit,
       coalesce(last_value("set".status IGNORE NULLS) OVER w, first_value(data.status) OVER w) AS status
FROM (SELECT DISTINCT * FROM card_log WHERE id IS NOT NULL AND ts IS NOT NULL)
WINDOW w AS (PARTITION BY id ORDER BY ts, seq)
