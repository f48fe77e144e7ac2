WITH ordered AS (
    SELECT *, lag(ts) OVER (PARTITION BY domain, id ORDER BY ts, seq) AS previous_ts FROM log_events
)
SELECT domain, seq, 'repeated_row' AS issue, id, ts FROM log_rows GROUP BY ALL HAVING count(*) > 1
UNION SELECT domain, seq, 'null_id', id, ts FROM log_rows WHERE id IS NULL
UNION SELECT domain, seq, 'null_ts', id, ts FROM log_rows WHERE ts IS NULL
UNION SELECT domain, seq, 'unknown_op', id, ts FROM log_rows WHERE op IS NULL OR op NOT IN ('c', 'u')
UNION SELECT domain, seq, 'payload_mismatch', id, ts FROM log_rows
      WHERE op = 'c' AND (NOT has_data OR has_set) OR op = 'u' AND (NOT has_set OR has_data)
UNION SELECT domain, seq, 'no_create_first', id, ts FROM ordered
      WHERE previous_ts IS NULL AND op IS DISTINCT FROM 'c'
UNION SELECT domain, seq, 'later_create', id, ts FROM ordered WHERE previous_ts IS NOT NULL AND op = 'c'
UNION SELECT domain, seq, 'tied_ts', id, ts FROM ordered WHERE previous_ts = ts
