WITH closings AS (
    SELECT * FROM card_states
    QUALIFY status = 'CLOSED' AND lag(status) OVER (PARTITION BY id ORDER BY ts, seq) IS DISTINCT FROM 'CLOSED'
)
SELECT c.seq, c.id, card_id, ts AS closed_ts, l.id AS account_record_id, to_ts AS unlinked_ts,
       to_ts - ts AS delay_ms,
       CASE WHEN l.id IS NULL THEN 'never_linked' WHEN to_ts IS NULL THEN 'still_linked'
            ELSE 'detached' END AS verdict
FROM closings c LEFT JOIN link_periods l ON l.domain = 'cards' AND link_key = card_id AND from_ts <= ts
QUALIFY row_number() OVER (PARTITION BY c.seq ORDER BY from_ts DESC, l.seq DESC) = 1
