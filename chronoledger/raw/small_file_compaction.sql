SELECT folder, date_trunc('month', landed_at AT TIME ZONE 'UTC')::DATE AS month, count(*) AS files,
       count(*) - count(body) AS null_bodies, count(DISTINCT body) AS distinct_bodies,
       coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes, min(seq) AS min_seq, max(seq) AS max_seq
FROM log_files GROUP BY ALL
