SELECT * EXCLUDE (seq, next_ts) FROM savings_states WHERE next_ts IS NULL
