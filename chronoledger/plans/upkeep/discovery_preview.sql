SELECT domain, (row_number() OVER (PARTITION BY domain ORDER BY id, ts, seq))::INTEGER AS row_no,
       * EXCLUDE (domain, ts, landed_at, has_data, has_set)
FROM log_events QUALIFY row_no <= 20
