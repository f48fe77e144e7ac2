SELECT domain, seq, id, ts, amount, count(*) OVER w AS count_24h,
       (sum(abs(amount)) OVER w)::BIGINT AS turnover_24h, (sum(amount) OVER w)::BIGINT AS net_24h
FROM value_transactions
WINDOW w AS (PARTITION BY domain, id ORDER BY ts RANGE BETWEEN 86399999 PRECEDING AND CURRENT ROW)
