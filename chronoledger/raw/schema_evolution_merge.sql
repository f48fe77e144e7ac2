SELECT folder, payload, field_name,
       CASE WHEN bool_and(type = 'integer') THEN 'bigint'
            WHEN bool_and(type IN ('integer', 'number')) THEN 'double'
            WHEN bool_and(type = 'boolean') THEN 'boolean' ELSE 'string' END AS column_type,
       date_trunc('month', min(landed_at) AT TIME ZONE 'UTC')::DATE AS added_month, count(*) AS filled_rows
FROM parsed_fields WHERE id IS NOT NULL AND ts IS NOT NULL AND type <> 'null' GROUP BY ALL
