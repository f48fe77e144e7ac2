-- Merging into an empty object drops the null fields.
SELECT domain, id, seq,
       json_merge_patch('{}', to_json(struct_pack(
           account_id, address, balance, card_id, card_number, credit_used, email, interest_rate_percent,
           monthly_limit, name, phone_number, savings_account_id, status)))::VARCHAR AS data,
       eff_from, eff_to, is_current, card_id, savings_account_id
FROM all_versions
