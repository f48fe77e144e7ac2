SELECT domain, id, (row_number() OVER (PARTITION BY domain, id ORDER BY abs(amount) DESC, ts, seq))::INTEGER AS place,
       seq, ts, amount
FROM value_transactions QUALIFY place <= 3
