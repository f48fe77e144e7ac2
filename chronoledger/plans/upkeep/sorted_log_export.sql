SELECT domain, row_number() OVER (PARTITION BY domain ORDER BY id NULLS FIRST, ts NULLS FIRST, seq) AS row_no,
       seq, id, op, ts
FROM (SELECT DISTINCT * FROM log_rows)
