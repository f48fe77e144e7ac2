SELECT m.domain, m.id, month,
       last(value ORDER BY v.ts, v.seq) FILTER (v.ts < start_ms) AS opening,
       coalesce(sum(amount) FILTER (v.ts >= start_ms AND amount > 0), 0)::BIGINT AS increases,
       coalesce(sum(-amount) FILTER (v.ts >= start_ms AND amount < 0), 0)::BIGINT AS decreases,
       count(amount) FILTER (v.ts >= start_ms) AS transactions,
       last(value ORDER BY v.ts, v.seq) AS closing
FROM product_months m
JOIN product_versions v ON v.domain = m.domain AND v.id = m.id AND v.ts < end_ms
LEFT JOIN value_transactions t ON t.domain = v.domain AND t.seq = v.seq
GROUP BY m.domain, m.id, month
