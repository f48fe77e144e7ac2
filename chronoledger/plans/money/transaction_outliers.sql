SELECT domain, seq, id, ts, amount, median_size, median(abs(abs(amount) - median_size)) OVER w AS spread
FROM (SELECT *, median(abs(amount)::DOUBLE) OVER (PARTITION BY domain, id) AS median_size FROM value_transactions)
WINDOW w AS (PARTITION BY domain, id)
QUALIFY count(*) OVER w >= 10 AND spread > 0 AND abs(amount) > median_size + 10 * spread
