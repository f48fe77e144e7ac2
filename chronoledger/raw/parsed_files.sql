-- Each raw file with its body as a JSON object, if it is one, and the envelope's well-typed parts.
WITH documents AS (
    SELECT *, CASE WHEN NOT json_valid(body) THEN NULL WHEN json_type(body) = 'OBJECT' THEN body::JSON END AS document
    FROM log_files
)
SELECT *,
       IF(json_type(document, '$.id') = 'VARCHAR', document ->> '$.id', NULL) AS id,
       IF(json_type(document, '$.op') = 'VARCHAR', document ->> '$.op', NULL) AS op,
       IF(json_type(document, '$.ts') IN ('BIGINT', 'UBIGINT'), TRY_CAST(document ->> '$.ts' AS BIGINT), NULL) AS ts,
       IF(json_type(document, '$.data') = 'OBJECT', document -> '$.data', NULL) AS data,
       IF(json_type(document, '$.set') = 'OBJECT', document -> '$.set', NULL) AS "set"
FROM documents
