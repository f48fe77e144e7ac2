SELECT * EXCLUDE (seq, next_ts) FROM document_states WHERE next_ts IS NULL
