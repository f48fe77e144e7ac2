WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY ts, seq)
            - row_number() OVER (PARTITION BY id, address, email, phone_number ORDER BY ts, seq) AS run
    FROM scd2_accounts
)
SELECT id, first(seq ORDER BY ts, seq) AS seq, min(eff_from) AS eff_from, max(eff_to) AS eff_to,
       max(is_current) AS is_current, address, email, phone_number, count(*) AS events
FROM numbered GROUP BY id, address, email, phone_number, run
