SELECT * EXCLUDE (seq, next_ts) FROM account_states WHERE next_ts IS NULL
