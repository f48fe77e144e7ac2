-- Each top-level field of each payload of each raw file.
WITH named AS (
    SELECT *, unnest(json_keys(fields)) AS field_name, unnest(json_extract(fields, '$.*')) AS value
    FROM (SELECT *, 'data' AS payload, data AS fields FROM parsed_files
          UNION ALL SELECT *, 'set', "set" FROM parsed_files)
)
SELECT seq, folder, landed_at, id, op, ts, payload, field_name, value,
       CASE WHEN json_type(value) IN ('BIGINT', 'UBIGINT') AND TRY_CAST(value AS BIGINT) IS NOT NULL THEN 'integer'
            WHEN json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN json_type(value) = 'VARCHAR' THEN 'string'
            ELSE lower(json_type(value)) END AS type
FROM named
