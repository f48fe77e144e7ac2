WITH counted AS (
    SELECT domain, link_key, count(DISTINCT l.id) AS linkers, count(DISTINCT r.id) AS holders
    FROM link_settings l FULL JOIN product_records r USING (domain, link_key)
    WHERE link_key <> '' GROUP BY ALL
)
SELECT domain, link_key, 'dangling' AS problem, linkers, holders FROM counted WHERE holders = 0
UNION ALL SELECT domain, link_key, 'never_linked', linkers, holders FROM counted WHERE linkers = 0
UNION ALL SELECT domain, link_key, 'shared', linkers, holders FROM counted WHERE linkers > 1
UNION ALL SELECT domain, link_key, 'duplicate_key', linkers, holders FROM counted WHERE holders > 1
