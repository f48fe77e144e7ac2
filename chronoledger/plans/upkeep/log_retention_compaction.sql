SELECT seq, id, op, ts, data_savings_account_id, data_balance, data_interest_rate_percent, data_status,
       set_balance, set_interest_rate_percent, set_status, 0 AS folded
FROM log_events WHERE domain = 'savings_accounts' AND epoch_ms(ts) >= '2024-07-01'
UNION ALL
SELECT seq, id, 'c', ts, savings_account_id, balance, interest_rate_percent, status,
       NULL, NULL, NULL, count(*) OVER (PARTITION BY id)
FROM savings_states WHERE epoch_ms(ts) < '2024-07-01'
QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts DESC, seq DESC) = 1
