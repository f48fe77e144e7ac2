SELECT * EXCLUDE (seq, next_ts) FROM card_states WHERE next_ts IS NULL
