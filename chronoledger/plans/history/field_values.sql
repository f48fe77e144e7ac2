-- Every field of every state as a row, null ones included.
SELECT domain, id, seq, ts, next_ts, field_name, text, NULL::DOUBLE AS number
FROM all_versions UNPIVOT INCLUDE NULLS (text FOR field_name IN (
    account_id, name, address, email, phone_number, card_id, savings_account_id, card_number, status))
UNION ALL
SELECT domain, id, seq, ts, next_ts, field_name, NULL, number
FROM all_versions UNPIVOT INCLUDE NULLS (number FOR field_name IN (
    credit_used, monthly_limit, balance, interest_rate_percent))
