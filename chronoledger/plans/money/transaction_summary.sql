SELECT owner, domain, count(*) AS transactions, min(ts) AS first_ts, max(ts) AS last_ts,
       sum(greatest(amount, 0))::BIGINT AS increases, sum(greatest(-amount, 0))::BIGINT AS decreases,
       sum(amount)::BIGINT AS net
FROM value_transactions JOIN product_records USING (domain, id) GROUP BY owner, domain
