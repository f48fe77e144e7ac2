SELECT domain, seq, id, ts, lag(value) OVER (PARTITION BY domain, id ORDER BY ts, seq) AS old_value,
       value AS new_value, new_value - old_value AS amount
FROM product_versions QUALIFY amount <> 0
