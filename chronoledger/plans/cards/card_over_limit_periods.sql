WITH numbered AS (
    SELECT *, count(*) FILTER ((credit_used > monthly_limit) IS NOT TRUE)
              OVER (PARTITION BY id ORDER BY ts, seq) AS run
    FROM card_states
)
SELECT id, first(seq ORDER BY ts, seq) AS seq, min(ts) AS from_ts, last(next_ts ORDER BY ts, seq) AS to_ts,
       max(credit_used - monthly_limit) AS peak_excess
FROM numbered WHERE credit_used > monthly_limit GROUP BY id, run
