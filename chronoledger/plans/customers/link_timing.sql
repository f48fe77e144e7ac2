SELECT domain, seq, l.id, link_key, from_ts AS ts, min(first_ts) AS child_ts, from_ts - child_ts AS offset_ms,
       CASE sign(offset_ms) WHEN 0 THEN 'same_instant' WHEN 1 THEN 'late' WHEN -1 THEN 'early'
            ELSE 'missing_child' END AS verdict
FROM link_periods l LEFT JOIN product_records USING (domain, link_key)
GROUP BY domain, seq, l.id, link_key, from_ts
