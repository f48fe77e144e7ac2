-- The state, as JSON, after each raw file that is an event.
WITH numbered AS (
    SELECT folder, id, seq, ts, lead(ts) OVER w AS next_ts, row_number() OVER w AS number
    FROM parsed_files WHERE id IS NOT NULL AND ts IS NOT NULL
    WINDOW w AS (PARTITION BY folder, id ORDER BY ts, seq)
), writes AS (
    SELECT f.*, number FROM parsed_fields f JOIN numbered USING (seq)
    WHERE type <> 'null' AND (payload = 'set' OR number = 1)
), in_force AS (
    SELECT e.*, field_name, value, IF(type = 'string', value ->> '$', NULL) AS text
    FROM numbered e LEFT JOIN writes w ON w.folder = e.folder AND w.id = e.id AND w.number <= e.number
    QUALIFY row_number() OVER (PARTITION BY e.seq, field_name ORDER BY w.number DESC, payload DESC) = 1
)
SELECT folder, id, seq, ts, next_ts,
       concat('{', string_agg(to_json(field_name) || ':' || value, ',' ORDER BY field_name), '}') AS data,
       max(text) FILTER (field_name = 'card_id') AS card_id,
       max(text) FILTER (field_name = 'savings_account_id') AS savings_account_id
FROM in_force GROUP BY ALL
