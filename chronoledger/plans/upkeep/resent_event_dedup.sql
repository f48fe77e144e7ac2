SELECT domain, seq, id, op, ts, copies, sends, first_landed_at
FROM (SELECT * EXCLUDE (seq, landed_at), min(seq) AS seq, count(*) AS copies, count(DISTINCT seq) AS sends,
             min(landed_at) AT TIME ZONE 'UTC' AS first_landed_at
      FROM log_rows GROUP BY ALL)
