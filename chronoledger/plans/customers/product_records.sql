-- Each card and savings record with the key it holds, its first time and its owner.
WITH records AS (SELECT domain, id, nullif(link_key, '') AS link_key, min(ts) AS first_ts
                 FROM product_versions GROUP BY ALL),
     linkers AS (SELECT domain, link_key, first(id ORDER BY ts, seq) AS linker FROM link_settings GROUP BY ALL)
SELECT records.*, coalesce(linker, id) AS owner FROM records LEFT JOIN linkers USING (domain, link_key)
