-- The versions of cards and savings accounts, with their key and money under common names.
SELECT *, coalesce(card_id, savings_account_id) AS link_key, coalesce(credit_used, balance) AS value
FROM all_versions WHERE domain <> 'accounts'
