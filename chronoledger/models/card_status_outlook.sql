WITH RECURSIVE month_ends AS (
    SELECT status, lead(status) OVER (PARTITION BY id ORDER BY month) AS next_status
    FROM card_states JOIN product_months USING (id)
    WHERE domain = 'cards' AND status IS NOT NULL AND ts < end_ms AND (next_ts IS NULL OR next_ts >= end_ms)
), shares AS (
    SELECT status, next_status, count(*) / sum(count(*)) OVER (PARTITION BY status) AS share
    FROM month_ends WHERE next_status IS NOT NULL GROUP BY status, next_status
    UNION ALL SELECT status, status, (count(next_status) = 0)::DOUBLE FROM month_ends GROUP BY status
), outlook AS (
    SELECT 0 AS months_ahead, status, (count(*) - count(next_status))::DOUBLE AS expected_cards
    FROM month_ends GROUP BY status
    UNION ALL
    SELECT months_ahead + 1, next_status, sum(expected_cards * share)
    FROM outlook JOIN shares USING (status) WHERE months_ahead < 12 GROUP BY months_ahead, next_status
)
SELECT * FROM outlook WHERE months_ahead > 0
