SELECT domain, epoch_ms(ts)::DATE AS day, count(*) AS transactions,
       sum(greatest(amount, 0))::BIGINT AS increases, sum(greatest(-amount, 0))::BIGINT AS decreases
FROM value_transactions GROUP BY ALL
