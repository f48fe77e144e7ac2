-- This holds where declared_fields lists exactly the fields of the typed logs.
WITH accepted AS (SELECT * FROM parsed_files ANTI JOIN raw_file_quarantine USING (seq)),
     payloads AS (
         SELECT seq, json_group_object(field_name, IF(json_type IS NULL, NULL, value)) AS p,
                count(*) FILTER (json_type IS NULL) AS extras
         FROM parsed_fields LEFT JOIN declared_fields USING (folder, field_name)
         WHERE payload = IF(op = 'c', 'data', 'set') GROUP BY seq
     )
SELECT seq, folder AS domain, id, op, ts, p ->> 'account_id' AS account_id, p ->> 'name' AS name,
       p ->> 'address' AS address, p ->> 'email' AS email, p ->> 'phone_number' AS phone_number,
       p ->> 'card_id' AS card_id, p ->> 'savings_account_id' AS savings_account_id,
       p ->> 'card_number' AS card_number, (p ->> 'credit_used')::BIGINT AS credit_used,
       (p ->> 'monthly_limit')::BIGINT AS monthly_limit, (p ->> 'balance')::BIGINT AS balance,
       (p ->> 'interest_rate_percent')::DOUBLE AS interest_rate_percent, p ->> 'status' AS status,
       coalesce(extras, 0)::INTEGER AS extra_fields
FROM accepted LEFT JOIN payloads USING (seq)
