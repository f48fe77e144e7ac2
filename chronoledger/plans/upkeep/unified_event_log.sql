-- The logs declare their payload fields in sorted order. Merging into {} drops the null ones.
SELECT DISTINCT domain, seq, id, op, ts,
       json_merge_patch('{}', data)::VARCHAR AS data_json, json_merge_patch('{}', changes)::VARCHAR AS set_json
FROM (SELECT 'accounts' AS domain, seq, id, op, ts, to_json(data) AS data, to_json("set") AS changes
      FROM account_log
      UNION ALL SELECT 'cards', seq, id, op, ts, to_json(data), to_json("set") FROM card_log
      UNION ALL SELECT 'savings_accounts', seq, id, op, ts, to_json(data), to_json("set") FROM savings_log)
