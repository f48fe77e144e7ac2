WITH mistyped AS (
    SELECT seq, min(field_name) AS mistyped_field FROM parsed_fields JOIN declared_fields USING (folder, field_name)
    WHERE payload = IF(op = 'c', 'data', 'set')
      AND type NOT IN ('null', json_type) AND (type, json_type) <> ('integer', 'number')
    GROUP BY seq
)
SELECT seq, folder, file_name,
       CASE WHEN NOT known THEN 'unknown_folder'
            WHEN document IS NULL THEN 'malformed'
            WHEN id IS NULL THEN 'bad_id'
            WHEN ts IS NULL THEN 'bad_ts'
            WHEN op IS NULL OR op NOT IN ('c', 'u') THEN 'bad_op'
            WHEN IF(op = 'c', data, "set") IS NULL THEN 'bad_payload'
            WHEN mistyped_field IS NOT NULL THEN 'bad_type' END AS reason,
       IF(reason = 'bad_type', mistyped_field, NULL) AS field_name
FROM (SELECT *, folder IN (SELECT folder FROM declared_fields) AS known FROM parsed_files)
LEFT JOIN mistyped USING (seq)
WHERE reason IS NOT NULL
