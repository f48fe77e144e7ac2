-- The versions of the record that each non-empty business key means: its smallest holder.
SELECT *, IF(domain = 'accounts', account_id, coalesce(card_id, savings_account_id)) AS key
FROM all_versions
QUALIFY key <> '' AND id = min(id) OVER (PARTITION BY domain, key)
