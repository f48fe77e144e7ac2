-- The activities for both allowances.
WITH spaced AS (
    SELECT *, unnest([0, 60000])::BIGINT AS gap_ms
    FROM (SELECT *, ts - lag(ts) OVER (PARTITION BY owner ORDER BY ts) AS silence FROM events_by_owner)
), numbered AS (
    SELECT *, count(*) FILTER (silence > gap_ms) OVER (PARTITION BY gap_ms, owner ORDER BY ts) AS activity
    FROM spaced
)
SELECT gap_ms, owner, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS records,
       string_agg(DISTINCT domain, ',' ORDER BY domain) AS domains,
       CASE WHEN bool_or(domain = 'cards' AND op = 'c') THEN 'card_open'
            WHEN bool_or(domain = 'savings_accounts' AND op = 'c') THEN 'savings_open'
            WHEN bool_or(domain = 'accounts' AND set_card_id = '') THEN 'card_close'
            WHEN count(DISTINCT domain) > 1 THEN 'multi_table'
            ELSE 'independent' END AS kind
FROM numbered GROUP BY gap_ms, owner, activity
