SELECT domain, seq, field_name, id, ts,
       lag(text) OVER w AS old_text, text AS new_text,
       lag(number) OVER w AS old_number, number AS new_number
FROM field_values
WINDOW w AS (PARTITION BY domain, id, field_name ORDER BY ts, seq)
QUALIFY old_text IS DISTINCT FROM text OR old_number IS DISTINCT FROM number
