WITH findings AS (
    SELECT folder, payload, field_name, landed_at,
           CASE WHEN IF(payload = 'data', in_data, in_set) IS NOT TRUE THEN 'undeclared'
                WHEN type = 'null' THEN 'explicit_null'
                WHEN type <> json_type AND (type, json_type) <> ('integer', 'number') THEN 'wrong_type' END AS problem
    FROM parsed_fields LEFT JOIN declared_fields USING (folder, field_name)
    UNION ALL
    SELECT folder, 'data', field_name, landed_at, 'missing' FROM parsed_files JOIN declared_fields USING (folder)
    WHERE in_data AND NOT list_contains(json_keys(data), field_name)
)
SELECT folder, payload, field_name, problem, count(*) AS files,
       min(landed_at) AT TIME ZONE 'UTC' AS first_landed_at, max(landed_at) AT TIME ZONE 'UTC' AS last_landed_at
FROM findings WHERE problem IS NOT NULL GROUP BY ALL
