SELECT coalesce(domain, 'all') AS domain, count(seq) AS records,
       count(DISTINCT (domain, seq)) FILTER (counts) AS events,
       count(DISTINCT (domain, seq)) FILTER (counts AND op = 'c') AS creates,
       count(DISTINCT (domain, seq)) FILTER (counts AND op = 'u') AS updates,
       count(DISTINCT (domain, id)) FILTER (counts) AS entities
FROM (VALUES ('accounts'), ('cards'), ('savings_accounts')) AS domains (domain)
LEFT JOIN (SELECT *, id IS NOT NULL AND ts IS NOT NULL AS counts FROM log_rows) USING (domain)
GROUP BY ROLLUP (domain)
