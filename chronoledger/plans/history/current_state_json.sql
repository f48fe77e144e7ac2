SELECT domain, v.id, ts, data, v.card_id, v.savings_account_id
FROM all_versions v JOIN history_json_export USING (domain, seq) WHERE v.is_current = 1
