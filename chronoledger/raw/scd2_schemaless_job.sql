SELECT folder, id, seq, data, strftime(epoch_ms(ts), '%Y-%m-%d %H:%M:%S') AS eff_from,
       coalesce(strftime(epoch_ms(next_ts), '%Y-%m-%d %H:%M:%S'), '2999-12-31 00:00:00') AS eff_to,
       (next_ts IS NULL)::INTEGER AS is_current, card_id, savings_account_id
FROM document_states
