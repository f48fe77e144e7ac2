WITH entered AS (
    SELECT * FROM card_states QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY id ORDER BY ts, seq)
), moves AS (
    SELECT id, lag(status) OVER w AS from_status, status AS to_status, ts - lag(ts) OVER w AS wait_ms
    FROM entered WINDOW w AS (PARTITION BY id ORDER BY ts, seq)
)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT id) AS cards,
       avg(wait_ms) AS mean_wait_ms, max(wait_ms) AS max_wait_ms,
       (from_status, to_status) IN (('PENDING', 'ACTIVE'), ('ACTIVE', 'CLOSED')) AS expected
FROM moves WHERE from_status IS NOT NULL GROUP BY from_status, to_status
