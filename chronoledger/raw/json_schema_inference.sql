SELECT folder, payload, field_name, count(*) AS files, count(*) FILTER (type = 'null') AS null_files,
       coalesce(string_agg(DISTINCT type, ',' ORDER BY type) FILTER (type <> 'null'), '') AS json_types,
       CASE WHEN count(DISTINCT nullif(type, 'null')) = 1 THEN json_types
            WHEN json_types = 'integer,number' THEN 'number' ELSE 'string' END AS merged_type
FROM parsed_fields GROUP BY folder, payload, field_name
